"""Side tables attached to rollups: migration verdicts and soundscape indices.

Both are read from analysis-job output files. "Later job wins" is an ordered
pick per key (``max_by`` over the job order), computed as an aggregate rather
than a sort of the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import spot_key, strip_ws
from chorus.operators.clean import nan_to_null
from chorus.operators.places import job_order_by_id
from chorus.operators.rollups import DECIMAL_LIMIT, exact_mean


def verdicts(verdict_rows: DataFrame, job_manifest: DataFrame) -> DataFrame:
    """Migration verdict per (project, spot key, species): per-spot files first, pooled as fallback."""
    rows = (verdict_rows.dropDuplicates(["project", "job_id", "file_kind", "row_no"])
            .join(job_order_by_id(job_manifest), ["project", "job_id"]))
    job_has_by_spot = (rows.filter(F.col("file_kind") == "by_spot")
                       .select("project", "job_id").distinct().withColumn("_by_spot_job", F.lit(True)))
    rows = rows.join(job_has_by_spot, ["project", "job_id"], "left")
    chosen = rows.filter(
        ((F.col("file_kind") == "by_spot") & F.col("_by_spot_job").isNotNull())
        | ((F.col("file_kind") == "all_species") & F.col("_by_spot_job").isNull()))
    keyed = chosen.withColumn(
        "spot_key", F.when(F.col("file_kind") == "by_spot", spot_key(F.col("spot"))).otherwise(F.lit("*")))
    value = F.struct(F.col("classification"), nan_to_null(F.col("sci")).alias("sci"),
                     nan_to_null(F.col("kurtosis")).alias("kurtosis"), nan_to_null(F.col("pmr")).alias("pmr"),
                     F.col("total_detections"))
    best = (keyed.groupBy("project", "spot_key", "species")
            .agg(F.max_by(value, F.struct("job_order", "row_no")).alias("_v")))
    pooled_projects = (rows.groupBy("project")
                       .agg(F.max(F.col("_by_spot_job").isNotNull().cast("int")).alias("_any_by_spot")))
    return (best.join(pooled_projects, "project", "left")
            .select("project", "spot_key", "species", "_v.classification", "_v.sci", "_v.kurtosis", "_v.pmr",
                    "_v.total_detections", (F.coalesce(F.col("_any_by_spot"), F.lit(0)) == 0).alias("pooled")))


def migration_join(rollup: DataFrame, vdf: DataFrame) -> DataFrame:
    """Per spot x species: the per-spot verdict of its common name, else the pooled one."""
    v = vdf.select("project", "spot_key", F.col("species").alias("common_name"),
                   F.struct("classification", "sci", "kurtosis", "pmr", "spot_key").alias("_v"))
    by_spot = v.withColumnRenamed("_v", "_spot_v")
    pooled = v.filter(F.col("spot_key") == "*").drop("spot_key").withColumnRenamed("_v", "_pool_v")
    base = rollup.select("project", "spot_key", "scientific_name", "common_name")
    m = (base.join(by_spot, ["project", "spot_key", "common_name"], "left")
         .join(pooled, ["project", "common_name"], "left")
         .withColumn("_m", F.coalesce("_spot_v", "_pool_v")))
    metrics = F.map_filter(
        F.map_from_arrays(F.array(F.lit("sci"), F.lit("kurtosis"), F.lit("pmr")),
                          F.array(F.col("_m.sci"), F.col("_m.kurtosis"), F.col("_m.pmr"))),
        lambda k, val: val.isNotNull())
    empty = F.create_map().cast("map<string,double>")
    return m.select("project", "spot_key", "scientific_name",
                    F.col("_m.classification").alias("migration_class"),
                    F.col("_m.spot_key").alias("verdict_spot"),
                    F.when(F.col("_m").isNull(), empty).otherwise(metrics).alias("metrics"))


def number(text: Column) -> Column:
    """Text as a double when it is written as a decimal number; casts alone would also take '1d' or '0x1p3'."""
    bare = strip_ws(text)
    return F.when(bare.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), bare.try_cast("double"))


def soundscape_indices(soundscape_rows: DataFrame, job_manifest: DataFrame) -> DataFrame:
    """Index values per (project, spot key, index): long rows as given, wide rows averaged."""
    rows = (soundscape_rows.dropDuplicates(["project", "job_id", "file_name", "index_name", "row_no"])
            .join(job_order_by_id(job_manifest), ["project", "job_id"])
            .withColumn("value", number(F.col("value_text")))
            .withColumn("index_name", strip_ws(F.col("index_name")))
            .withColumn("spot_key", spot_key(F.col("spot")))
            .filter(F.col("value").isNotNull() & F.col("index_name").isNotNull() & (F.col("index_name") != "")))
    long_rows = (rows.filter(F.col("layout") == "long")
                 .select("project", "spot_key", "index_name", "job_order", "file_name", "row_no",
                         F.round("value", 4).alias("value")))
    wide_rows = (rows.filter(F.col("layout") == "wide")
                 .groupBy("project", "spot_key", "index_name", "job_order", "file_name")
                 .agg(F.when(F.max(F.abs("value")) < DECIMAL_LIMIT, F.round(exact_mean(F.col("value")), 4).cast("double"))
                      .otherwise(F.round(F.avg("value"), 4)).alias("value"),
                      F.max("row_no").alias("row_no")))
    both = long_rows.unionByName(wide_rows)
    return (both.groupBy("project", "spot_key", "index_name")
            .agg(F.max_by("value", F.struct("job_order", "file_name", "row_no")).alias("value")))
