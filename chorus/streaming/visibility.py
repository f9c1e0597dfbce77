"""Projects that turn private leave the published catalogue, whether or not new detections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import projects
from chorus.plans import commits, publish
from chorus.sources.tables import SCHEMAS
from chorus.streaming.incremental import run_until_caught_up


def follow_visibility(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Read project metadata as it lands, oldest file first, and withdraw projects from the catalogue under ``out``.

    The newest metadata of a project counts; if it can't be read or is missing, the project is private. A project leaves
    all tables in one commit, and a batch that is repeated after a restart changes nothing.

    Returns one row per project that was published before: published (still), spot_species (its rows
    now) and removed (those it had before and has no longer).
    """
    before = commits.state(out)

    def apply(batch: DataFrame, number: int) -> None:
        newest = batch.groupBy("project").agg(F.max_by("meta_json", F.struct("dir_mtime", "meta_json")).alias("meta_json"))
        private = newest.join(projects.public_projects(newest), "project", "left_anti")
        published = commits.state(out)["projects"]
        if gone := [r["project"] for r in private.collect() if r["project"] in published]:
            publish.prune_projects(out, gone)

    stream = (spark.readStream.schema(SCHEMAS["project_meta"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    run_until_caught_up(stream, apply, checkpoint)
    counts = lambda state, name: _rows(spark, out, state).groupBy("project").agg(F.count("*").alias(name))
    now = counts(commits.state(out), "spot_species")
    return (counts(before, "earlier").join(now.withColumn("published", F.lit(True)), "project", "left")
            .select("project", F.coalesce("published", F.lit(False)).alias("published"),
                    F.coalesce("spot_species", F.lit(0)).cast("long").alias("spot_species"),
                    (F.col("earlier") - F.coalesce("spot_species", F.lit(0))).cast("long").alias("removed")))


def _rows(spark: SparkSession, out: str, state: dict) -> DataFrame:
    found = publish.published_table(spark, out, "spot_species", state)
    return spark.createDataFrame([], "project string") if found is None else found
