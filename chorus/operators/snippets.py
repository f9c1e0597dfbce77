"""Best audio snippets: the per-project snippet index, species resolution, per-spot and global picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import basename, spot_key, strip_ws


def _public_entries(entries: DataFrame, public: DataFrame) -> DataFrame:
    # Rows equal on (project, pos) are copies of one entry.
    return entries.join(public, "project", "left_semi").dropDuplicates(["project", "pos"])


def snippet_index(entries: DataFrame, public: DataFrame) -> DataFrame:
    """Every index entry with a skip reason (not an object / no path) or its file and confidence."""
    reason = (F.when(F.col("entry_kind") != "object", "not_object")
              .when(F.col("snippet_rel_path").isNull() | (strip_ws(F.col("snippet_rel_path")) == ""), "no_path"))
    usable = reason.isNull()
    return _public_entries(entries, public).select(
        "project", "pos", "entry_key", reason.alias("skip_reason"),
        F.when(usable, F.coalesce(F.col("max_confidence"), F.lit(0.0))).alias("confidence"),
        F.when(usable, basename(F.col("snippet_rel_path"))).alias("snippet_file"))


def snippet_species(entries: DataFrame, index: DataFrame, rollup: DataFrame, dim: DataFrame) -> DataFrame:
    """Species of each usable entry by a fixed cascade of name matches.

    (1) scientific name among the project's rolled-up species, (2) common name
    (lower-cased) among them, (3) scientific name in the species dictionary,
    (4) common name in the dictionary. A common name matching several species
    resolves to the smallest scientific name.
    """
    usable = (index.filter(F.col("skip_reason").isNull()).select("project", "pos")
              .join(entries.dropDuplicates(["project", "pos"])
                    .select("project", "pos", F.col("scientific_name").alias("_sci"),
                            F.lower(F.col("common_name")).alias("_common")), ["project", "pos"]))
    proj_sci = rollup.select("project", F.col("scientific_name").alias("_sci")).distinct() \
        .withColumn("_m1", F.col("_sci"))
    proj_common = (rollup.filter(F.col("common_name").isNotNull())
                   .groupBy("project", F.lower(F.col("common_name")).alias("_common"))
                   .agg(F.min("scientific_name").alias("_m2")))
    dim_sci = dim.select(F.col("scientific_name").alias("_sci")).distinct().withColumn("_m3", F.col("_sci"))
    dim_common = (dim.filter(F.col("common_name").isNotNull())
                  .groupBy(F.lower(F.col("common_name")).alias("_common"))
                  .agg(F.min("scientific_name").alias("_m4")))
    return (usable.join(proj_sci, ["project", "_sci"], "left")
            .join(proj_common, ["project", "_common"], "left")
            .join(dim_sci, ["_sci"], "left")
            .join(dim_common, ["_common"], "left")
            .select("project", "pos", F.coalesce("_m1", "_m2", "_m3", "_m4").alias("scientific_name")))


def spot_snippets(entries: DataFrame, index: DataFrame, species: DataFrame, rollup: DataFrame) -> DataFrame:
    """Snippet per spot x species present in the rollup; the last entry in file order wins."""
    e = (entries.dropDuplicates(["project", "pos"])
         .select("project", "pos", spot_key(F.col("spot")).alias("spot_key"), "detection_start",
                 "detection_end", "snippet_start", "snippet_end"))
    cand = (species.filter(F.col("scientific_name").isNotNull())
            .join(index.select("project", "pos", "snippet_file", "confidence"), ["project", "pos"])
            .join(e, ["project", "pos"])
            .join(rollup.select("project", "spot_key", "scientific_name"),
                  ["project", "spot_key", "scientific_name"], "left_semi"))
    payload = F.struct("pos", "snippet_file", "confidence", "detection_start", "detection_end",
                       "snippet_start", "snippet_end")
    return (cand.groupBy("project", "spot_key", "scientific_name")
            .agg(F.max_by(payload, "pos").alias("_s"))
            .select("project", "spot_key", "scientific_name", "_s.*"))


def best_snippet(spot_snips: DataFrame) -> DataFrame:
    """One snippet per species across projects: highest confidence, ties to earliest (project, pos)."""
    w = Window.partitionBy("scientific_name").orderBy(F.desc("confidence"), "project", "pos")
    return (spot_snips.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("scientific_name", "project", "spot_key", "pos", "confidence", "snippet_file",
                    "snippet_start", "snippet_end"))
