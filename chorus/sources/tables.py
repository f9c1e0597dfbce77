"""Raw input tables of a monitoring project store, read with declared schemas.

Each table is the flattened form of one kind of file a project keeps on disk
(detection CSVs, project.json, job manifests, position files, ...). They are
read as Parquet with an explicit schema: columns are matched by name and type,
so a drifted file cannot shift columns, a type change fails the read, and only
the columns a job selects are scanned. Missing required detection columns are
reported by :func:`check_required_columns`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARAM = T.StructType([T.StructField("key", S), T.StructField("value", S)])
TASK = _schema(("task_id", S), ("step", S), ("status", S), ("created_at", S), ("started_at", S),
               ("finished_at", S), ("returncode", I), ("params", T.ArrayType(PARAM)),
               ("results", T.ArrayType(S)))
SHARE = _schema(("step", S), ("hash", S), ("path", S), ("expire", L), ("has_password", B))
AUDIO_SPOT = _schema(("filename", S), ("spot", S))
RESULT_FILE = _schema(("path", S), ("length", L))

SCHEMAS: dict[str, T.StructType] = {
    # one row per line of a project's detection file
    "detections": _schema(
        ("project", S), ("source_file", S), ("line_no", L), ("arrived_at", TS),
        ("scientific_name", S), ("common_name", S), ("confidence", D), ("filename", S),
        ("filepath", S), ("spot", S), ("date", S), ("hour", I), ("start_time", D), ("end_time", D),
        ("label", S), ("min_confidence", D), ("iucn_category", S), ("audio_id", S)),
    # one row per project folder with the raw text of project.json
    "project_meta": _schema(("project", S), ("meta_json", S), ("dir_mtime", TS)),
    # one row per entry of a project's species -> category map
    "category_cache": _schema(("project", S), ("scientific_name", S), ("category", S)),
    # one row per analysis job folder
    "job_manifests": _schema(
        ("project", S), ("script", S), ("job_id", S), ("dir_mtime", TS), ("created_at", S),
        ("spots", T.ArrayType(S)), ("start_date", S), ("end_date", S),
        ("tasks", T.ArrayType(TASK)), ("shares", T.ArrayType(SHARE)),
        ("audio_spots", T.ArrayType(AUDIO_SPOT)), ("result_files", T.ArrayType(RESULT_FILE))),
    # one row per item of a detection job's position file
    "geo_points": _schema(("project", S), ("job_id", S), ("pos", I), ("name", S), ("lat", D), ("lon", D)),
    # one row per line of a migration classification CSV
    "verdict_rows": _schema(
        ("project", S), ("job_id", S), ("file_kind", S), ("row_no", I), ("spot", S), ("species", S),
        ("sci", D), ("kurtosis", D), ("pmr", D), ("total_detections", L), ("classification", S)),
    # one row per value of a soundscape-index CSV
    "soundscape_rows": _schema(
        ("project", S), ("job_id", S), ("file_name", S), ("layout", S), ("row_no", I), ("spot", S),
        ("index_name", S), ("value_text", S)),
    # one row per entry of a project's best-snippet index, in file order
    "snippet_entries": _schema(
        ("project", S), ("pos", I), ("entry_key", S), ("entry_kind", S), ("common_name", S),
        ("scientific_name", S), ("spot", S), ("max_confidence", D), ("snippet_rel_path", S),
        ("detection_start", D), ("detection_end", D), ("snippet_start", D), ("snippet_end", D)),
    # one row per file found under <project>/<spot_dir>/audio/
    "audio_files": _schema(
        ("project", S), ("spot_dir", S), ("filename", S), ("length", L), ("modification_time", TS),
        ("sample_rate", I), ("frames", L), ("channels", I), ("gps_lat", D), ("gps_lon", D)),
    # one row per spot in a registration request batch
    "spot_registrations": _schema(
        ("batch_id", S), ("row_no", L), ("source_project_id", S), ("source_spot_id", S), ("name", S),
        ("description", S), ("latitude", D), ("longitude", D)),
    # one row per spot and day of environment data
    "weather_daily": _schema(
        ("project", S), ("spot", S), ("observation_date", T.DateType()), ("sunrise_at", TS),
        ("sunset_at", TS), ("rainfall_mm", D), ("temperature_min_c", D), ("temperature_max_c", D),
        ("temperature_mean_c", D), ("humidity_mean", D), ("severe_weather", B)),
    # one row per file on a recorder's memory card, with its first bytes
    "card_files": _schema(
        ("card", S), ("path", S), ("project", S), ("spot", S), ("length", L), ("modification_time", TS),
        ("head", T.BinaryType())),
    # one row per line of a project's processed-files ledger
    "processed_lines": _schema(("project", S), ("line_no", L), ("line", S)),
}

# Columns every detection file must have; a file missing any of them cannot be read.
REQUIRED_DETECTION_COLUMNS = ("scientific_name", "common_name", "confidence", "filename", "spot",
                              "date", "hour")


class MissingColumnsError(ValueError):
    """A detection input lacks required columns."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def check_required_columns(columns: list[str], required=REQUIRED_DETECTION_COLUMNS) -> None:
    """Fail naming every missing required column."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError("detections lack required columns: " + ", ".join(missing))


class RawTables:
    """Lazily opened raw tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy whose ``name`` table is replaced by ``df`` (e.g. a streamed slice)."""
        out = RawTables(self.spark, self.root, self._cache)
        out._cache[name] = df
        return out
