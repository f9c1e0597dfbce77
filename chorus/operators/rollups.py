"""Rollups of clean detections to spot, spot x species and daily grain.

Aggregation is shaped for skew and volume: every rollup is a keyed aggregate
with map-side partial aggregation, so a spot holding a third of all rows sends
one partial row per task through the shuffle. Distinct counts that would make
Spark replicate rows (several COUNT DISTINCT in one aggregate) are read from the
lower-grain rollups instead, and the 24-hour histogram is built as 24 counters
inside the spot x species aggregate rather than by a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.clean import ARRIVAL_ORDER

SPOT = ("project", "spot_key")
SPOT_SPECIES = ("project", "spot_key", "scientific_name")
HOURS = 24


def _first_in_arrival(value: Column) -> Column:
    """Value of the earliest line in arrival order among lines where it is non-null."""
    order = F.when(value.isNotNull(), F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return F.min_by(value, order)


#: Numbers from here on do not fit the decimals of exact_mean.
DECIMAL_LIMIT = 1e10


def exact_mean(col: Column) -> Column:
    """Mean of the values as written (decimal arithmetic), so half-up rounding of a tie is exact."""
    return F.avg(col.try_cast("decimal(20,10)"))


def spot_species_daily(clean: DataFrame) -> DataFrame:
    """Detections per spot, species and day (no zero rows)."""
    return (clean.groupBy(*SPOT_SPECIES, "observation_date")
            .agg(F.count(F.lit(1)).alias("detection_count")))


def species_core(clean: DataFrame) -> DataFrame:
    """One aggregate per spot x species: counts, confidence, dates, names, category, hours."""
    hour_counters = [F.count(F.when(F.col("hour") == h, 1)).alias(f"_h{h}") for h in range(HOURS)]
    agg = (clean.groupBy(*SPOT_SPECIES)
           .agg(F.count(F.lit(1)).alias("detection_count"),
                exact_mean(F.col("confidence")).alias("_avg_conf"),
                F.max("confidence").alias("_max_conf"),
                F.min("observation_date").alias("first_detection_date"),
                F.max("observation_date").alias("last_detection_date"),
                F.mode("common_name", True).alias("common_name"),
                _first_in_arrival(F.col("category")).alias("iucn_category"),
                *hour_counters))
    return (agg.withColumn("average_confidence", F.round("_avg_conf", 4).cast("double"))
            .withColumn("maximum_confidence", F.round("_max_conf", 4))
            .withColumn("hourly_counts", F.array(*[F.col(f"_h{h}") for h in range(HOURS)]))
            .drop("_avg_conf", "_max_conf", *[f"_h{h}" for h in range(HOURS)]))


def spot_species_rollup(core: DataFrame, daily: DataFrame) -> DataFrame:
    """Spot x species summary; active days are the number of its daily rows."""
    days = daily.groupBy(*SPOT_SPECIES).agg(F.count(F.lit(1)).alias("active_days"))
    return (core.join(days, list(SPOT_SPECIES), "left")
            .select(*SPOT_SPECIES, "common_name", "detection_count", "active_days",
                    "average_confidence", "maximum_confidence", "first_detection_date",
                    "last_detection_date", "iucn_category", "hourly_counts"))


def hourly_counts(rollup: DataFrame) -> DataFrame:
    return rollup.select(*SPOT_SPECIES, "hourly_counts")


def confidence_floor_columns(max_floor: Column, min_floor: Column, known: Column, rows: Column) -> tuple[Column, Column]:
    """Floor = largest known floor; heterogeneous when runs disagree, any is unknown, or none is known."""
    heterogeneous = max_floor.isNull() | (max_floor != min_floor) | (known != rows)
    return max_floor, heterogeneous


def spot_rollup(clean: DataFrame, rollup: DataFrame, daily: DataFrame, audio_counts: DataFrame) -> DataFrame:
    """Spot summary: richness, detections, active days, recordings, dates, label, floor."""
    # Counted per label and per file first: each is a sum of fixed size, so lines are not sorted for their texts.
    labels = (clean.groupBy(*SPOT, "spot_label")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min("observation_date").alias("_first"),
                   F.max("observation_date").alias("_last"),
                   F.max("min_confidence").alias("_max"),
                   F.min("min_confidence").alias("_min"),
                   F.count("min_confidence").alias("_known")))
    core = (labels.groupBy(*SPOT)
            .agg(F.sum("_n").alias("total_detections"),
                 F.min_by("spot_label", F.struct(-F.col("_n"), "spot_label")).alias("spot_label"),
                 F.array_sort(F.collect_set("spot_label")).alias("label_variants"),
                 F.min("_first").alias("first_recording_date"),
                 F.max("_last").alias("last_recording_date"),
                 F.max("_max").alias("_max_floor"),
                 F.min("_min").alias("_min_floor"),
                 F.sum("_known").alias("_known_floor")))
    files = (clean.select(*SPOT, "filename").distinct()
             .groupBy(*SPOT).agg(F.count("filename").alias("_distinct_files")))
    richness = rollup.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("species_richness"))
    days = (daily.select(*SPOT, "observation_date").distinct()
            .groupBy(*SPOT).agg(F.count(F.lit(1)).alias("active_days")))
    floor, hetero = confidence_floor_columns(F.col("_max_floor"), F.col("_min_floor"),
                                             F.col("_known_floor"), F.col("total_detections"))
    return (core.join(files, list(SPOT), "left")
            .join(richness, list(SPOT), "left")
            .join(days, list(SPOT), "left")
            .join(audio_counts, list(SPOT), "left")
            .select(*SPOT, "spot_label", "label_variants", "species_richness", "total_detections",
                    "active_days",
                    F.coalesce(F.col("file_count"), F.col("_distinct_files")).alias("recording_count"),
                    "first_recording_date", "last_recording_date",
                    floor.alias("confidence_floor"), hetero.alias("heterogeneous_floor")))


def confidence_floor(spots: DataFrame) -> DataFrame:
    return spots.select(*SPOT, "confidence_floor", "heterogeneous_floor")


def date_pairs(daily: DataFrame) -> Column:
    return F.struct(F.date_format("observation_date", "yyyy-MM-dd").alias("date"),
                    F.col("detection_count").alias("count"))


def daily_pairs(daily: DataFrame) -> DataFrame:
    """Ordered (date, count) pairs per spot x species, built from the daily grain."""
    return (daily.groupBy(*SPOT_SPECIES)
            .agg(F.array_sort(F.collect_list(date_pairs(daily))).alias("daily_counts")))


def monthly_counts(daily: DataFrame) -> DataFrame:
    """Ordered (month, count) pairs per spot x species, summed up from the daily grain."""
    months = (daily.groupBy(*SPOT_SPECIES, F.date_format("observation_date", "yyyy-MM").alias("month"))
              .agg(F.sum("detection_count").alias("count")))
    return (months.groupBy(*SPOT_SPECIES)
            .agg(F.array_sort(F.collect_list(F.struct("month", "count"))).alias("monthly_counts")))


def common_name_mode(clean: DataFrame) -> DataFrame:
    """Most frequent common-name spelling per spot x species (ties: smallest), uses, variants."""
    names = (clean.filter(F.col("common_name").isNotNull())
             .groupBy(*SPOT_SPECIES, "common_name").agg(F.count(F.lit(1)).alias("n")))
    variants = names.groupBy(*SPOT_SPECIES).agg(F.count(F.lit(1)).alias("variants"))
    w = Window.partitionBy(*SPOT_SPECIES).orderBy(F.desc("n"), F.asc("common_name"))
    top = (names.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
           .select(*SPOT_SPECIES, "common_name", F.col("n").alias("uses")))
    keys = clean.select(*SPOT_SPECIES).distinct()
    return (keys.join(top, list(SPOT_SPECIES), "left")
            .join(variants, list(SPOT_SPECIES), "left")
            .select(*SPOT_SPECIES, "common_name", "uses",
                    F.coalesce(F.col("variants"), F.lit(0)).cast("long").alias("variants")))


def activity_rank(rollup: DataFrame) -> DataFrame:
    """Species rank within each spot: detections descending, then scientific name."""
    w = Window.partitionBy(*SPOT).orderBy(F.desc("detection_count"), F.asc("scientific_name"))
    return rollup.select(*SPOT_SPECIES, "detection_count", F.row_number().over(w).alias("activity_rank"))


def reconcile(spots: DataFrame, rollup: DataFrame, daily: DataFrame, clean: DataFrame) -> DataFrame:
    """Keys whose rollup total, species sum, daily sum and direct count disagree (expect none)."""
    a = spots.select(*SPOT, F.col("total_detections").alias("rollup_total"))
    b = rollup.groupBy(*SPOT).agg(F.sum("detection_count").alias("species_sum"))
    c = daily.groupBy(*SPOT).agg(F.sum("detection_count").alias("daily_sum"))
    d = clean.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("direct_total"))
    keys = a.select(*SPOT).unionByName(d.select(*SPOT)).distinct()
    joined = (keys.join(a, list(SPOT), "left").join(b, list(SPOT), "left")
              .join(c, list(SPOT), "left").join(d, list(SPOT), "left"))
    cols = ["rollup_total", "species_sum", "daily_sum", "direct_total"]
    agree = F.lit(True)
    for x in cols[1:]:
        agree = agree & F.col(cols[0]).eqNullSafe(F.col(x))
    return joined.filter(~agree).select(*SPOT, *cols)


def approx_species_richness(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct species and recordings per project and month (HyperLogLog++)."""
    return (clean.groupBy("project", F.date_format("observation_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("scientific_name", rsd).alias("est_species"),
                 F.approx_count_distinct("filename", rsd).alias("est_recordings")))
