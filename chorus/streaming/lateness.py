"""Which clean detections arrive behind an event-time watermark.

A windowed stream with watermark W drops a line whose event date lies more than
W before the greatest event date seen so far. This report finds those lines in
the whole history, without a single-task global window: lines are cut into
buckets by arrival, each bucket computes a running maximum, and a per-bucket
maximum (one row per bucket) supplies the carry-in from all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.clean import ARRIVAL_ORDER
from chorus.session import scratch_path

#: Lines that one bucket, which is sorted in one task, holds at most, about.
BUCKET_LINES = 1 << 20


def earlier_max(df: DataFrame, value: str, order: tuple[str, ...] = ARRIVAL_ORDER,
                buckets: int | None = None) -> DataFrame:
    """Adds ``_earlier_max``: the greatest ``value`` among rows strictly earlier in ``order``.

    Rows are cut into buckets by all columns of the order, so a bulk load that arrives at one
    time is spread like any other. They are written with their bucket, as the cuts come from a sample.
    """
    spark = df.sparkSession
    n = buckets or max(2, spark.sparkContext.defaultParallelism, df.count() // BUCKET_LINES)
    path = scratch_path(spark, "arrival-buckets")
    df.repartitionByRange(n, *order).withColumn("_b", F.spark_partition_id()).write.parquet(path)
    bucketed = spark.read.parquet(path)
    within = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_max", F.max(value).over(within))
    # One row per bucket (a bounded, small table): the carry-in of everything before it.
    per_bucket = bucketed.groupBy("_b").agg(F.max(value).alias("_part_max"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_part_max").over(before).alias("_carry"))
    return (local.join(F.broadcast(carry), "_b", "left")
            .withColumn("_earlier_max", F.greatest("_local_max", "_carry"))
            .drop("_b", "_local_max", "_carry"))


def late_detections(clean: DataFrame, lateness_hours: int = 72, buckets: int | None = None) -> DataFrame:
    """Clean lines whose event date is behind the watermark when they arrive, with their lag in days."""
    lines = clean.select("project", *ARRIVAL_ORDER, "observation_date")
    marked = earlier_max(lines, "observation_date", buckets=buckets)
    event = F.col("observation_date").cast("timestamp")
    watermark = F.col("_earlier_max").cast("timestamp") - F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    return (marked.filter(F.col("_earlier_max").isNotNull() & (event < watermark))
            .select("project", "source_file", "line_no", "observation_date",
                    F.datediff("_earlier_max", "observation_date").cast("int").alias("lag_days")))
