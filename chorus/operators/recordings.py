"""Recordings and occurrences: the audio-file grain of the catalogue and its public views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import clean_name, strip_ws
from chorus.operators.clean import ARRIVAL_ORDER

REC = ["project", "spot_key", "filename"]


def audio_id(given: Column, project: Column, spot: Column, filename: Column) -> Column:
    """Stable recording id: the supplied id, else 'aud_' + 24 hex digits of SHA-256(project NUL spot NUL file)."""
    supplied = strip_ws(given)
    digest = F.sha2(F.concat_ws("\u0000", strip_ws(project), spot, filename), 256)
    return F.when(supplied != "", supplied).otherwise(F.concat(F.lit("aud_"), F.substring(digest, 1, 24)))


def _placed_clean(clean: DataFrame, placed: DataFrame) -> DataFrame:
    return (clean.join(placed.select("project", "spot_key"), ["project", "spot_key"], "left_semi")
            .withColumn("filename", clean_name(F.col("filename")))
            .filter(F.col("filename").isNotNull()))


def recordings(clean: DataFrame, placed: DataFrame, audio_meta: DataFrame) -> DataFrame:
    """One row per audio file holding clean detections at a placed spot."""
    first = F.min_by(F.struct("observation_date", "hour", "audio_id"), F.struct(*ARRIVAL_ORDER))
    recs = (_placed_clean(clean, placed).groupBy(*REC)
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("detections")))
    meta = (audio_meta.groupBy("project", "spot_key", "filename")
            .agg(F.min_by(F.struct("duration_s", "sample_rate"), "spot_dir").alias("_m")))
    return (recs.join(meta, REC, "left")
            .select(*REC,
                    audio_id(F.col("_f.audio_id"), F.col("project"), F.col("spot_key"),
                             F.col("filename")).alias("audio_id"),
                    F.concat(F.lit("projects/"), F.col("project"), F.lit("/"), F.col("spot_key"),
                             F.lit("/audio/"), F.col("filename")).alias("relative_path"),
                    F.col("_f.observation_date").alias("recorded_date"),
                    F.col("_f.hour").alias("hour"), "detections",
                    F.col("_m.duration_s").alias("duration_s"), F.col("_m.sample_rate").alias("sample_rate")))


def occurrences(clean: DataFrame, placed: DataFrame) -> DataFrame:
    """Every published detection occurrence: clean rows at placed spots with a file name."""
    return _placed_clean(clean, placed).select(
        "project", "source_file", "line_no", "spot_key", "filename", "scientific_name", "confidence",
        "start_time", "end_time")


def _occurrence_stats() -> list[Column]:
    return [F.count(F.lit(1)).alias("occurrence_count"), F.max("confidence").alias("max_confidence"),
            F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end")]


def spot_recordings(recs: DataFrame, public_occ: DataFrame) -> DataFrame:
    """Per recording with public detections: count, best confidence and time span."""
    stats = public_occ.groupBy(*REC).agg(*_occurrence_stats())
    return (recs.select(*REC, "recorded_date").join(stats, REC)
            .select(*REC, "recorded_date", "occurrence_count", "max_confidence", "first_start", "last_end"))


def species_recordings(public_occ: DataFrame) -> DataFrame:
    """Per public species and recording it was heard in: count, best confidence, time span."""
    return public_occ.groupBy("scientific_name", *REC).agg(*_occurrence_stats())


def recording_species(spot_recs: DataFrame, public_occ: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct public species of each recording, ordered by common name then scientific name."""
    names = dim.select("scientific_name", "common_name")
    pairs = (public_occ.select(*REC, "scientific_name").distinct()
             .join(names, "scientific_name", "left"))
    lists = pairs.groupBy(*REC).agg(
        F.array_sort(F.collect_list(F.struct("common_name", "scientific_name"))).alias("species"))
    return spot_recs.select(*REC).join(lists, REC, "left")


def recording_pages(spot_recs: DataFrame, page_size: int = 25) -> DataFrame:
    """Page numbers for each spot's recordings, newest first; any page is one filter away.

    A spot may hold a large share of all recordings, so positions are not numbered in
    one window over the whole spot. Recordings are numbered within (spot, day) and
    offset by the number of recordings on newer days of the spot, which comes from a
    small spot x day count table.
    """
    if not 1 <= int(page_size) <= 100:
        raise ValueError(f"page size must be within 1..100, got {page_size}")
    L = int(page_size)
    day = ["project", "spot_key", "recorded_date"]
    per_day = spot_recs.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"))
    newer_first = (Window.partitionBy("project", "spot_key").orderBy(F.desc_nulls_last("recorded_date"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_day.select(*day, F.coalesce(F.sum("_n").over(newer_first), F.lit(0)).alias("_offset"),
                             F.sum("_n").over(Window.partitionBy("project", "spot_key")).alias("total"))
    within = Window.partitionBy(*day).orderBy("filename")
    return (spot_recs.withColumn("_r", F.row_number().over(within))
            .join(offsets, day, "left")
            .withColumn("position", (F.col("_offset") + F.col("_r")).cast("int"))
            .withColumn("page", ((F.col("position") - 1) / L).cast("int") + 1)
            .select(*REC, "position", "page", F.col("total").cast("long").alias("total"),
                    (F.col("page") * L < F.col("total")).alias("has_next"),
                    (F.col("page") > 1).alias("has_previous")))


def visible_recordings(recs: DataFrame, public_occ: DataFrame) -> DataFrame:
    """Whether each recording may be streamed publicly: it has a public detection."""
    seen = public_occ.select(*REC).distinct().withColumn("_v", F.lit(True))
    return (recs.select(*REC).join(seen, REC, "left")
            .select(*REC, F.coalesce(F.col("_v"), F.lit(False)).alias("visible")))
