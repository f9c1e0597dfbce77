"""Audio folder listings: file counts, WAV header facts, recorder positions, name parsing, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import clean_name, spot_key


def _public_audio(audio_files: DataFrame, public: DataFrame) -> DataFrame:
    # Rows equal on (project, spot_dir, filename) are copies of one listing entry.
    return (audio_files.join(public, "project", "left_semi")
            .dropDuplicates(["project", "spot_dir", "filename"]))


def audio_counts(audio_files: DataFrame, public: DataFrame) -> DataFrame:
    """Files per (project, spot key); when spellings of a folder collide the last folder wins."""
    per_dir = (_public_audio(audio_files, public)
               .groupBy("project", "spot_dir").agg(F.count(F.lit(1)).alias("n")))
    return (per_dir.groupBy("project", spot_key(F.col("spot_dir")).alias("spot_key"))
            .agg(F.max_by("n", "spot_dir").alias("file_count")))


def audio_metadata(audio_files: DataFrame, public: DataFrame) -> DataFrame:
    """Duration (s, 3 places) and sample rate of WAV files from their header facts."""
    is_wav = F.coalesce(F.lower(F.col("filename")).endswith(".wav"), F.lit(False))
    ok = is_wav & F.col("frames").isNotNull() & (F.col("sample_rate") > 0)
    return _public_audio(audio_files, public).select(
        "project", "spot_dir", "filename",
        spot_key(F.col("spot_dir")).alias("spot_key"),
        is_wav.alias("is_wav"),
        F.when(ok, F.round(F.col("frames") / F.col("sample_rate"), 3)).alias("duration_s"),
        F.when(is_wav, F.col("sample_rate")).alias("sample_rate"))


def modal_position(audio_files: DataFrame, public: DataFrame) -> DataFrame:
    """Most common recorder position per spot (never an average), with conflict flags."""
    fixes = (_public_audio(audio_files, public)
             .filter(F.col("gps_lat").isNotNull() & F.col("gps_lon").isNotNull()
                     & ~((F.col("gps_lat") == 0) & (F.col("gps_lon") == 0))
                     & F.col("gps_lat").between(-90, 90) & F.col("gps_lon").between(-180, 180))
             .select("project", spot_key(F.col("spot_dir")).alias("spot_key"),
                     F.col("gps_lat").alias("lat"), F.col("gps_lon").alias("lon")))
    pairs = fixes.groupBy("project", "spot_key", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    # Most fixes first, then the smallest lat, then the smallest lon (negation is exact).
    rank = F.struct(F.col("n"), F.lit(0.0) - F.col("lat"), F.lit(0.0) - F.col("lon"))
    return (pairs.groupBy("project", "spot_key")
            .agg(F.max_by(F.struct("lat", "lon"), rank).alias("_p"),
                 F.sum("n").alias("fixes"), F.count(F.lit(1)).alias("distinct_fixes"))
            .select("project", "spot_key", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"),
                    F.col("fixes").cast("long").alias("fixes"), F.col("distinct_fixes").cast("long").alias("distinct_fixes"),
                    (F.col("distinct_fixes") > 1).alias("conflicting")))


_RECORDING_NAME = r"^(.+)_([0-9]{8})_([0-9]{6})\.[A-Za-z0-9]+$"


def parse_recording_name(audio_files: DataFrame) -> DataFrame:
    """Split SPOT_YYYYMMDD_HHMMSS.ext file names into spot, date and time."""
    name = F.col("filename")
    matched = name.rlike(_RECORDING_NAME)
    g = [F.regexp_extract(name, _RECORDING_NAME, i) for i in (1, 2, 3)]
    day = F.try_to_date(g[1], "yyyyMMdd")
    hh, mm, ss = (F.substring(g[2], 1, 2).cast("int"), F.substring(g[2], 3, 2).cast("int"),
                  F.substring(g[2], 5, 2).cast("int"))
    clock_ok = (hh <= 23) & (mm <= 59) & (ss <= 59)
    at = F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                                 F.concat_ws(":", F.substring(g[2], 1, 2), F.substring(g[2], 3, 2),
                                             F.substring(g[2], 5, 2))),
                        "yyyy-MM-dd HH:mm:ss")
    return (audio_files.dropDuplicates(["project", "spot_dir", "filename"])
            .select("project", "spot_dir", "filename",
                    F.when(matched, g[0]).alias("name_spot"),
                    F.when(matched, day).alias("recorded_date"),
                    F.when(matched & day.isNotNull() & clock_ok, at).alias("recorded_at")))


def unanalysed_audio(audio_files: DataFrame, detections: DataFrame, public: DataFrame) -> DataFrame:
    """Audio files that no detection line of the project refers to (any category or usability)."""
    referenced = (detections.join(public, "project", "left_semi")
                  .select("project", clean_name(F.col("filename")).alias("filename"),
                          spot_key(F.col("spot")).alias("spot_key"))
                  .filter(F.col("filename").isNotNull() & F.col("spot_key").isNotNull())
                  .distinct())
    files = (_public_audio(audio_files, public)
             .select("project", "spot_dir", "filename", spot_key(F.col("spot_dir")).alias("spot_key")))
    return (files.join(referenced, ["project", "filename", "spot_key"], "left_anti")
            .select("project", "spot_dir", "filename"))


def missing_audio(recordings: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Catalogue recordings whose file is not in the folder listing of its spot."""
    listed = (audio_files.select("project", "filename", spot_key(F.col("spot_dir")).alias("spot_key"))
              .distinct())
    return (recordings.select("project", "spot_key", "filename")
            .join(listed, ["project", "spot_key", "filename"], "left_anti"))
