"""Builders of small change feeds for tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from quayside.entities import Entity

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def image(entity: Entity, **values):
    """A full image of `entity` with the given fields, others NULL."""
    names = [f.name for f in entity.image.fields]
    unknown = set(values) - set(names)
    if unknown:
        raise KeyError(unknown)
    row = {n: None for n in names}
    row["is_deleted"] = False
    row.update(values)
    return tuple(row[n] for n in names)


def change(seq, op, before=None, after=None, ts=None, arrived=None, tx=None):
    ts = ts or T0 + dt.timedelta(minutes=seq)
    arrived = arrived or ts + dt.timedelta(seconds=1)
    return (seq, op, ts, arrived, tx if tx is not None else seq, before, after)


def feed(spark, entity: Entity, changes):
    return spark.createDataFrame(changes, entity.envelope_schema)
