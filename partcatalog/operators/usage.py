"""Delivery and feedback reports, and the approximate statistics that stay
cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.functions.text import key_form
from partcatalog.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_month


def delivery_lateness(files: DataFrame, threshold_days: float = 7.0) -> DataFrame:
    """Per product family (key form) and UTC delivery month: files, late
    files (delivered more than the threshold after their last change) and
    the largest delay in hours."""
    delay = F.unix_micros("delivered_at") - F.unix_micros("modified_at")
    return (
        files.where(F.col("product_family").isNotNull())
        .select(
            key_form(F.col("product_family")).alias("product_family"),
            utc_month("delivered_at").alias("delivery_month"),
            delay.alias("delay"),
        )
        .groupBy("product_family", "delivery_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("file_count"),
            F.count_if(F.col("delay") > F.lit(int(threshold_days * MICROS_PER_DAY))).cast("long").alias("late_count"),
            (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """File names delivered more than once, with their delivery history."""
    return (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("delivery_count"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("delivery_count") >= 2)
    )


def acceptance_counts(feedback: DataFrame, key: str) -> DataFrame:
    """Rows, labeled rows, accepted rows and the acceptance rate per key."""
    return (
        feedback.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("feedback_count"),
            F.count_if(F.col("accepted").isNotNull()).cast("long").alias("labeled_count"),
            F.count_if(F.col("accepted")).cast("long").alias("accepted_count"),
        )
        .withColumn(
            "acceptance_rate",
            F.when(F.col("labeled_count") > 0, F.col("accepted_count") / F.col("labeled_count")).cast("double"),
        )
    )


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (relative standard
    deviation ``rsd``); one fixed-size sketch per group, merged map-side."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("distinct_estimate"))


def heavy_hitters(keys: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Every key making up at least ``min_share`` of the rows, with its count.

    Counts are combined map-side per key, and the threshold is applied with
    the total row count, a single scalar.
    """
    total = keys.count()
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(key, F.col("n").cast("double").alias("count_estimate"))


def approx_quantiles(df: DataFrame, value: str, levels: list[float], accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch; rank error 1/accuracy)."""
    q = df.agg(F.percentile_approx(value, levels, accuracy).alias("q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("quantile"), F.col("q").alias("value")))
    )
