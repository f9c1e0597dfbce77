"""Spot registration batches: validation and application against the registered set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import strip_ws

# Field limits of a registration row (characters).
MAX_PROJECT_ID = 120
MAX_SPOT_ID = 120
MAX_NAME = 200


def validate_spots(registrations: DataFrame) -> DataFrame:
    """Each registration row, trimmed, with the first failing rule as its reason."""
    project, spot, name = (strip_ws(F.col(c)) for c in ("source_project_id", "source_spot_id", "name"))
    desc = strip_ws(F.col("description"))
    lat, lon = F.col("latitude"), F.col("longitude")

    def blank(c):
        return c.isNull() | (c == "")

    reason = (F.when(blank(project), "blank_project")
              .when(F.length(project) > MAX_PROJECT_ID, "project_too_long")
              .when(blank(spot), "blank_spot")
              .when(F.length(spot) > MAX_SPOT_ID, "spot_too_long")
              .when(blank(name), "blank_name")
              .when(F.length(name) > MAX_NAME, "name_too_long")
              .when(lat.isNull() | F.isnan(lat) | ~lat.between(-90, 90), "bad_latitude")
              .when(lon.isNull() | F.isnan(lon) | ~lon.between(-180, 180), "bad_longitude"))
    return (registrations.dropDuplicates(["batch_id", "row_no"])
            .select("batch_id", "row_no", project.alias("source_project_id"), spot.alias("source_spot_id"),
                    name.alias("name"), F.when(desc != "", desc).alias("description"),
                    reason.isNull().alias("valid"), reason.alias("reason"), "latitude", "longitude"))


SPOT = ["source_project_id", "source_spot_id"]


def register_spots(registrations: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Validated rows with their status: created, conflict or rejected, and the reason when refused.

    Rows count in (batch_id, row_no) order. The first valid row of a (project, spot) key creates
    it, unless `registered` holds the key; other rows of the key conflict. A created spot
    links to the first spot at exactly the same coordinates, registered ones first. Both rules
    are keyed aggregates joined back, so no ordered scan over the whole batch is needed.
    """
    rows = validate_spots(registrations)
    order = F.struct("batch_id", "row_no")
    valid = rows.filter("valid")
    first = valid.groupBy(*SPOT).agg(F.min(order).alias("_first"))
    place = ["latitude", "longitude"]
    if registered is not None:
        first = first.join(registered.select(*SPOT).distinct(), SPOT, "left_anti")
    judged = valid.join(first, SPOT, "left").withColumn(
        "status", F.when(order == F.col("_first"), "created").otherwise("conflict")).drop("_first")
    canonical = judged.filter("status = 'created'").groupBy(*place).agg(F.min_by("row_no", order).alias("_new"))
    if registered is not None:
        known = registered.groupBy(*place).agg(F.min_by("canonical_row_no", order).alias("_known"))
        canonical = canonical.join(known, place, "left").select(*place, F.coalesce("_known", "_new").alias("_new"))
    judged = (judged.join(canonical, place, "left")
              .withColumn("canonical_row_no", F.when(F.col("status") == "created", F.col("_new"))).drop("_new")
              .withColumn("reason", F.when(F.col("status") == "conflict", "already_registered")))
    refused = rows.filter("not valid").withColumns({"status": F.lit("rejected"), "canonical_row_no": F.lit(None).cast("long")})
    return judged.unionByName(refused).drop("valid")
