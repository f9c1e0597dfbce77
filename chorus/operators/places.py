"""Spot positions: latest coordinates from job position files, placement, location keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import spot_key

SPOT = ["project", "spot_key"]


def geo_key(lat: Column, lon: Column) -> Column:
    """Fixed-width location key 'lat:lon', 5 decimals each, rounded half-even on the binary value."""
    fmt = F.lit("0.00000")
    return F.concat(F.call_function("format_number", lat, fmt), F.lit(":"),
                    F.call_function("format_number", lon, fmt))


def job_order_by_id(job_manifest: DataFrame) -> DataFrame:
    """(project, job_id) -> job_order, for side files that name a job without its script."""
    return job_manifest.groupBy("project", "job_id").agg(F.max("job_order").alias("job_order"))


def latest_coordinates(geo_points: DataFrame, job_manifest: DataFrame) -> DataFrame:
    """Per spot, the position item of the latest job, later items of that job winning."""
    items = (geo_points.dropDuplicates(["project", "job_id", "pos"])
             .join(job_order_by_id(job_manifest), ["project", "job_id"])
             .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & ~F.isnan("lat") & ~F.isnan("lon")
                     & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
             .withColumn("spot_key", spot_key(F.col("name")))
             .filter(F.col("spot_key").isNotNull() & (F.col("spot_key") != "")))
    best = F.max_by(F.struct("lat", "lon"), F.struct("job_order", "pos"))
    return (items.groupBy(*SPOT).agg(best.alias("_p"))
            .select(*SPOT, F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon")))


def place_spots(spots: DataFrame, coordinates: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Rolled-up spots with a position: new coordinates, else the previously stored position."""
    placed = spots.select(*SPOT, F.col("spot_label").alias("name")).join(coordinates, SPOT, "left")
    if previous is not None:
        old = previous.select(*SPOT, F.col("lat").alias("_old_lat"), F.col("lon").alias("_old_lon"))
        has_new = F.col("lat").isNotNull()
        placed = (placed.join(old, SPOT, "left")
                  .withColumn("_lat", F.when(has_new, F.col("lat")).otherwise(F.col("_old_lat")))
                  .withColumn("_lon", F.when(has_new, F.col("lon")).otherwise(F.col("_old_lon")))
                  .select(*SPOT, "name", F.col("_lat").alias("lat"), F.col("_lon").alias("lon")))
    return (placed.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(*SPOT, "name", "lat", "lon", geo_key(F.col("lat"), F.col("lon")).alias("geo_key")))


def unplaced_spots(spots: DataFrame, placed: DataFrame) -> DataFrame:
    """Rolled-up spots that cannot be published: no position is known."""
    return spots.join(placed, SPOT, "left_anti").select(*SPOT, "total_detections")


def geo_keys(coordinates: DataFrame) -> DataFrame:
    return coordinates.select(*SPOT, geo_key(F.col("lat"), F.col("lon")).alias("geo_key"))


def colocated_spots(placed: DataFrame) -> DataFrame:
    """Location keys held by two or more placed spots."""
    return (placed.groupBy("geo_key")
            .agg(F.count(F.lit(1)).alias("spot_count"),
                 F.array_sort(F.collect_list(F.concat_ws("/", "project", "spot_key"))).alias("spots"))
            .filter(F.col("spot_count") >= 2))
