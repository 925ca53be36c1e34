"""Error spike alerts: each whole hour at which an entity has had more than
twenty errors in the trailing twenty-four hours.

The trailing count at hour h is the count of a 24-hour window ending at h,
so it is a sliding window of 24 hours advancing by one hour. Alerts are kept
from the hour of the entity's first error to the hour after its last; on a
stream the same aggregation runs with a watermark on the error time
(`spike_counts` accepts a streaming DataFrame).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .views import live_errors

THRESHOLD = 20


def spike_counts(errors: DataFrame, span: str = "24 hours", step: str = "1 hour") -> DataFrame:
    """Errors per entity in every trailing `span` window ending on a `step`."""
    return (errors.groupBy("table_name", F.window("error_timestamp", span, step).alias("w"))
            .agg(F.count(F.lit(1)).alias("errors_24h"))
            .select("table_name", F.col("w.end").alias("alert_hour"), "errors_24h"))


def alerts_from_counts(counts: DataFrame, threshold: int = THRESHOLD,
                       span_hours: int = 24) -> DataFrame:
    """Hours with more than `threshold` errors in the trailing window, from
    the hour of an entity's first error to the hour after its last.

    Both bounds follow from the windows themselves: the first window holding
    an error ends one hour after that error's hour, and the last one ends
    `span_hours` after the last error's hour."""
    bounds = counts.groupBy("table_name").agg(
        (F.min("alert_hour") - F.expr("INTERVAL 1 HOUR")).alias("_first"),
        (F.max("alert_hour") - F.make_dt_interval(F.lit(0), F.lit(span_hours - 1)))
        .alias("_last"))
    return (counts.where(F.col("errors_24h") > threshold)
            .join(bounds, "table_name")
            .where((F.col("alert_hour") >= F.col("_first")) & (F.col("alert_hour") <= F.col("_last")))
            .select("table_name", "alert_hour", "errors_24h"))


def error_spike_alerts(spark: SparkSession, base: str, threshold: int = THRESHOLD) -> DataFrame:
    """Hours at which an entity had more than `threshold` errors in 24 hours."""
    errors = live_errors(spark, base).select("table_name", "error_timestamp")
    return alerts_from_counts(spike_counts(errors), threshold)
