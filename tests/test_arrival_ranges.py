from datetime import datetime, timedelta

from quayside.streaming.replay import arrival_chunks


def test_ranges_hold_every_row_once(spark):
    start = datetime(2024, 1, 1)
    timed = [(i, start + timedelta(hours=i) if i % 5 else None) for i in range(40)]
    for rows in (timed, [(i, None) for i in range(3)], []):
        parts = arrival_chunks(spark.createDataFrame(rows, "id long, at timestamp_ntz"), "at")
        assert len(parts) == 4
        assert sorted(row["id"] for part in parts for row in part.collect()) == [i for i, _ in rows]
