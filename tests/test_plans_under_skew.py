"""Joins on a hot product or customer are split at run time."""

import contextlib
import io

import pytest
from quayside.plans.views import FeedSource, item_lines

LOW = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
       "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01",
       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("job", [lambda spark, base: item_lines(FeedSource(spark, base))])
def test_hot_keys_are_split(spark, sf01, job):
    before = {key: spark.conf.get(key, None) for key in LOW}
    for key, value in LOW.items():
        spark.conf.set(key, value)
    try:
        rows = job(spark, sf01)
        rows.collect()
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            rows.explain()
        assert "skew=true" in plan.getvalue()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
