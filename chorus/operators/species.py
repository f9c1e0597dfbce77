"""The species dictionary and the read-side public-species gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import strip_ws
from chorus.operators.clean import DROPPED_CATEGORIES


def project_names(rollup: DataFrame) -> DataFrame:
    """Common name and category of each species within a project, from its spot x species rows.

    The common name comes from the species' row at the first spot key, and the category
    from the first row that has one: a row holds the category that arrived first at its spot.
    """
    order = F.when(F.col("iucn_category").isNotNull(), F.col("spot_key"))
    return (rollup.groupBy("project", "scientific_name")
            .agg(F.min_by("common_name", "spot_key").alias("common_name"),
                 F.min_by("iucn_category", order).alias("category")))


def remember_names(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """`current` with `seen`, and the names that only an earlier pass found in the same projects."""
    current = current.withColumn("seen", F.lit(True))
    if previous is None:
        return current
    gone = (previous.join(current, ["project", "scientific_name"], "left_anti")
            .join(current.select("project").distinct(), "project", "left_semi"))
    return current.unionByName(gone.withColumn("seen", F.lit(False)))


def dictionary(names: DataFrame) -> DataFrame:
    """One entry per scientific name; the project last in binary order wins, one that still has the species before others."""
    order = F.struct("seen", "project") if "seen" in names.columns else F.col("project")
    best = names.groupBy("scientific_name").agg(F.max_by(F.struct("common_name", "category", "project"), order).alias("_v"))
    return best.select("scientific_name", "_v.common_name", "_v.category", F.col("_v.project").alias("source_project"))


def species_dim(rollup: DataFrame) -> DataFrame:
    """The dictionary of one pass: display common name and category per scientific name."""
    return dictionary(project_names(rollup)).drop("source_project")


def is_public_category(category) -> F.Column:
    return category.isNotNull() & ~F.upper(strip_ws(category)).isin(*DROPPED_CATEGORIES)


def public_species(dim: DataFrame, rollup: DataFrame, placed: DataFrame) -> DataFrame:
    """Species the catalogue may show: categorised, not sensitive, at one placed spot or more."""
    at_placed = rollup.select("project", "spot_key", "scientific_name").join(
        placed.select("project", "spot_key"), ["project", "spot_key"], "left_semi")
    return (dim.filter(is_public_category(F.col("category")))
            .join(at_placed.select("scientific_name"), "scientific_name", "left_semi"))


def placed_public_rollup(rollup: DataFrame, placed: DataFrame, public: DataFrame) -> DataFrame:
    """Spot x species rows at placed spots whose species is public."""
    return (rollup.join(placed.select("project", "spot_key"), ["project", "spot_key"], "left_semi")
            .join(public.select("scientific_name"), "scientific_name", "left_semi"))
