"""Catalogue questions answered as DataFrame queries over the rollups.

Each question is one plan: semi joins instead of IN-subqueries, pre-aggregated
left joins instead of per-spot lookups, and windows over already-aggregated
(spot or species grain) frames, never over raw detections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import spot_key, strip_ws
from chorus.operators.rollups import HOURS, SPOT, SPOT_SPECIES, date_pairs, monthly_counts

SPOT_L = list(SPOT)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def check_window(start, end) -> tuple[dt.date, dt.date]:
    d1, d2 = _as_date(start), _as_date(end)
    if d1 > d2:
        raise ValueError(f"date window start {d1} is after its end {d2}")
    return d1, d2


def numbered(rows: DataFrame, lead: dict[str, Callable], *then: str) -> DataFrame:
    """`rows` with `rank`, their number in the order of the `lead` columns (each F.asc or F.desc) and then of `then`.

    Rows are numbered within each combination of the lead columns, in parallel, and moved up by
    the rows that come before it. Only one row per combination passes through a single task.
    """
    order = [way(name) for name, way in lead.items()]
    before = F.sum("_n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(*lead).agg(F.count("*").alias("_n"))
               .select(*(F.col(name).alias(f"_{name}") for name in lead), F.coalesce(before, F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(*lead).orderBy(*then))
    return (rows.withColumn("_within", within)
            .join(offsets, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in lead])
            .withColumn("rank", (F.col("_before") + F.col("_within")).cast("int"))
            .drop("_within", "_before", *(f"_{name}" for name in lead)))


def _species_count(placed: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    per_spot = pub_rollup.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("species_count"),
                                              F.sum("detection_count").alias("detection_total"))
    return (placed.join(per_spot, SPOT_L, "left")
            .withColumn("species_count", F.coalesce("species_count", F.lit(0)).cast("long"))
            .withColumn("detection_total", F.coalesce("detection_total", F.lit(0)).cast("long")))


def spots_overview(placed: DataFrame, pub_rollup: DataFrame, job_spots: DataFrame) -> DataFrame:
    """Every placed spot with public-species count, detections, job count and overall rank."""
    jobs = job_spots.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("job_count"))
    ranked = numbered(_species_count(placed, pub_rollup), {"species_count": F.desc, "project": F.asc}, "spot_key")
    return (ranked.join(jobs, SPOT_L, "left")
            .withColumn("job_count", F.coalesce("job_count", F.lit(0)).cast("long"))
            .select(*SPOT, "name", "lat", "lon", "species_count", "detection_total", "job_count", "rank"))


def competition_rank(placed: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    """Placed spots ranked by public-species count, equal counts sharing a rank."""
    spots = _species_count(placed, pub_rollup).select(*SPOT, "species_count")
    above = F.sum("_n").over(Window.orderBy(F.desc("species_count")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = (spots.groupBy("species_count").agg(F.count("*").alias("_n"))  # one row per distinct count
             .select("species_count", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("competition_rank")))
    return spots.join(ranks, "species_count").select(*SPOT, "species_count", "competition_rank")


def most_detected_species(pub_rollup: DataFrame) -> DataFrame:
    """One-row frame naming the public species with the most detections (ties: smallest name)."""
    totals = pub_rollup.groupBy("scientific_name").agg(F.sum("detection_count").alias("_n"))
    return (totals.orderBy(F.desc("_n"), "scientific_name").limit(1)
            .select(F.col("scientific_name").alias("_target")))


def spots_for_species(pub_rollup: DataFrame, daily: DataFrame, placed: DataFrame, name: str | None = None,
                      start=None, end=None) -> DataFrame:
    """Spots where one public species was detected, ranked by detections (optionally in a window).

    Without a name the question is asked for the most detected public species, chosen
    inside the plan rather than collected to the driver.
    """
    if (start is None) != (end is None):
        raise ValueError("give both window dates or neither")
    if name is None:
        target = most_detected_species(pub_rollup)
        rows = pub_rollup.join(target, F.col("scientific_name") == F.col("_target"), "left_semi")
    else:
        rows = pub_rollup.filter(F.col("scientific_name") == F.lit(name))
    if start is None:
        hits = rows.select(*SPOT, F.col("detection_count").alias("detections"))
    else:
        d1, d2 = check_window(start, end)
        in_window = daily.filter(F.col("observation_date").between(F.lit(d1), F.lit(d2)))
        hits = (in_window.join(rows.select(*SPOT_SPECIES), list(SPOT_SPECIES), "left_semi")
                .groupBy(*SPOT).agg(F.sum("detection_count").alias("detections")))
    return numbered(hits, {"detections": F.desc, "project": F.asc}, "spot_key").select(*SPOT, "detections", "rank")


def spots_by_migration(migration: DataFrame, pub_rollup: DataFrame, verdict_class: str) -> DataFrame:
    """Placed spots where public species carry the given migration verdict (any case)."""
    target = (verdict_class or "").strip().lower()
    m = (migration.filter(F.lower(F.col("migration_class")) == F.lit(target))
         .join(pub_rollup.select(*SPOT_SPECIES), list(SPOT_SPECIES), "left_semi"))
    return m.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("species_matching"))


def _of_class(migration: DataFrame, verdict_class: str) -> DataFrame:
    return migration.filter(F.lower(strip_ws(F.col("migration_class"))) == verdict_class.strip().lower())


def commonest_species(migration: DataFrame, placed: DataFrame, verdict_class: str) -> str | None:
    """The species that carries a migration class at the most placed spots (ties: smallest name)."""
    rows = _of_class(migration, verdict_class).join(placed, SPOT_L, "left_semi").groupBy("scientific_name").count()
    first = rows.orderBy(F.desc("count"), "scientific_name").first()
    return first["scientific_name"] if first else None


def find_spots(placed: DataFrame, pub_rollup: DataFrame, daily: DataFrame, migration: DataFrame,
               species: str | None = None, verdict_class: str | None = None, start=None, end=None) -> DataFrame:
    """Placed spots that meet every condition given, ranked.

    species: the spot has detections of this public species. verdict_class: that species, or any when none
    is given, has the migration class there. start, end: the species was detected in the window,
    both days included; either may be left out, and detections are counted in the window only.
    Spots rank by the species' detections, or by their number of public species without one.
    """
    if species is None and (start is not None or end is not None):
        raise ValueError("a date window needs a species")
    if start is not None and end is not None:
        check_window(start, end)
    verdict_class = (verdict_class or "").strip()
    spots = _species_count(placed, pub_rollup)
    marked = _of_class(migration, verdict_class) if verdict_class else None
    if species is None:
        if marked is not None:
            spots = spots.join(marked, SPOT_L, "left_semi")
        spots = spots.withColumns({c: F.lit(None).cast("long") for c in ("detection_count", "active_days")})
        order = "species_count"
    else:
        days = daily.filter(F.col("scientific_name") == species).join(pub_rollup, list(SPOT_SPECIES), "left_semi")
        if marked is not None:
            days = days.join(marked, list(SPOT_SPECIES), "left_semi")
        if start is not None:
            days = days.filter(F.col("observation_date") >= F.lit(_as_date(start)))
        if end is not None:
            days = days.filter(F.col("observation_date") <= F.lit(_as_date(end)))
        spots = spots.join(days.groupBy(*SPOT).agg(F.sum("detection_count").alias("detection_count"),
                                                   F.count("*").alias("active_days")), SPOT_L)
        order = "detection_count"
    return numbered(spots, {order: F.desc, "project": F.asc}, "spot_key").select(
        *SPOT, "name", "lat", "lon", "species_count", "detection_count", "active_days", F.col("rank").alias("activity_rank"))


def spot_rank(pub_rollup: DataFrame) -> DataFrame:
    """For every public species at once, its spots ranked by detections (partitioned by species)."""
    w = Window.partitionBy("scientific_name").orderBy(F.desc("detection_count"), "project", "spot_key")
    return pub_rollup.select("scientific_name", *SPOT, "detection_count",
                             F.row_number().over(w).alias("spot_rank"))


# Categories counted as threatened (vulnerable), compared upper-cased and trimmed.
THREATENED_CATEGORIES = ("VU", "VULNERABLE")


def threatened_spots(placed: DataFrame, rollup: DataFrame, dim: DataFrame) -> DataFrame:
    """Placed spots ranked by their number of vulnerable species."""
    vu = dim.filter(F.upper(strip_ws(F.col("category"))).isin(*THREATENED_CATEGORIES)).select("scientific_name")
    counts = (rollup.join(vu, "scientific_name", "left_semi")
              .groupBy(*SPOT).agg(F.count(F.lit(1)).alias("threatened_richness")))
    # Names are nearly unique, so their first letters stand for them in the parts numbered in parallel.
    spots = placed.join(counts, SPOT_L).withColumn("initials", F.substring("name", 1, 2))
    return numbered(spots, {"threatened_richness": F.desc, "initials": F.asc}, "name", "project", "spot_key").select(
        *SPOT, "name", "threatened_richness", "rank")


def bird_inventory(pub_rollup: DataFrame, dim: DataFrame) -> DataFrame:
    """Each placed spot's public species with counts, most detected first."""
    w = Window.partitionBy(*SPOT).orderBy(F.desc("detection_count"), "scientific_name")
    return (pub_rollup.select(*SPOT_SPECIES, "detection_count")
            .join(dim.select("scientific_name", "common_name", "category"), "scientific_name", "left")
            .select(*SPOT_SPECIES, "common_name", "category", "detection_count",
                    F.row_number().over(w).alias("position")))


def top_species(pub_rollup: DataFrame, k: int = 8) -> DataFrame:
    """The k most detected public species of each placed spot."""
    w = Window.partitionBy(*SPOT).orderBy(F.desc("detection_count"), "scientific_name")
    return (pub_rollup.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
            .select(*SPOT, "position", "scientific_name", "detection_count"))


def _zero_hours() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), HOURS)


def spot_hourly(placed: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    """Each placed spot's 24-hour vector: element-wise sum over its public species."""
    sums = (pub_rollup.groupBy(*SPOT)
            .agg(*[F.sum(F.col("hourly_counts")[h]).alias(f"_h{h}") for h in range(HOURS)]))
    vec = F.array(*[F.col(f"_h{h}").cast("long") for h in range(HOURS)])
    return (placed.select(*SPOT).join(sums, SPOT_L, "left")
            .select(*SPOT, F.when(F.col("_h0").isNull(), _zero_hours()).otherwise(vec).alias("hourly")))


def hour_heatmap(pub_rollup: DataFrame, top: int = 20) -> DataFrame:
    """Normalised 24-hour heatmap of each placed spot's most active public species."""
    w = Window.partitionBy(*SPOT).orderBy(F.desc("detection_count"), "scientific_name")
    ranked = pub_rollup.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
    cells = ranked.select(*SPOT_SPECIES, F.array_max("hourly_counts").alias("_max"),
                          F.posexplode("hourly_counts").alias("hour", "count"))
    return cells.select(*SPOT_SPECIES, "hour", "count",
                        F.when(F.col("_max") > 0, F.col("count") / F.col("_max")).otherwise(F.lit(0.0))
                        .alias("intensity"))


def date_window(daily: DataFrame, rollup: DataFrame, ranks: DataFrame, start, end) -> DataFrame:
    """Spot x species activity re-aggregated within [start, end]; rank and confidence stay all-time."""
    d1, d2 = check_window(start, end)
    inside = daily.filter(F.col("observation_date").between(F.lit(d1), F.lit(d2))
                          & (F.col("detection_count") > 0))
    agg = (inside.groupBy(*SPOT_SPECIES)
           .agg(F.sum("detection_count").alias("window_count"),
                F.count(F.lit(1)).alias("window_days"),
                F.min("observation_date").alias("window_first"),
                F.max("observation_date").alias("window_last"),
                F.array_sort(F.collect_list(date_pairs(inside))).alias("window_daily")))
    return (agg.join(ranks.select(*SPOT_SPECIES, "activity_rank"), list(SPOT_SPECIES), "left")
            .join(rollup.select(*SPOT_SPECIES, "maximum_confidence"), list(SPOT_SPECIES), "left"))


def spot_dossier(placed: DataFrame, spots: DataFrame, soundscape: DataFrame, hourly: DataFrame,
                 ranks: DataFrame, job_spots: DataFrame) -> DataFrame:
    """One record per placed spot: summary, indices, hour profile, top species, job count."""
    indices = (soundscape.groupBy(*SPOT)
               .agg(F.map_from_entries(F.collect_list(F.struct("index_name", "value"))).alias("indices")))
    top = (ranks.filter(F.col("activity_rank") <= 8).groupBy(*SPOT)
           .agg(F.array_sort(F.collect_list(F.struct("activity_rank", "scientific_name"))).alias("_t")))
    jobs = job_spots.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("job_count"))
    empty_map = F.create_map().cast("map<string,double>")
    return (placed.select(*SPOT)
            .join(spots.select(*SPOT, "species_richness", "total_detections", "active_days", "recording_count"),
                  SPOT_L, "left")
            .join(indices, SPOT_L, "left").join(hourly, SPOT_L, "left")
            .join(top, SPOT_L, "left").join(jobs, SPOT_L, "left")
            .select(*SPOT, "species_richness", "total_detections", "active_days", "recording_count",
                    F.coalesce("indices", empty_map).alias("indices"), "hourly",
                    F.coalesce(F.transform("_t", lambda x: x["scientific_name"]),
                               F.array().cast("array<string>")).alias("top_species"),
                    F.coalesce("job_count", F.lit(0)).cast("long").alias("job_count")))


def environment_window(weather: DataFrame, placed: DataFrame, start, end) -> DataFrame:
    """Daily environment records of placed spots within [start, end]."""
    d1, d2 = check_window(start, end)
    measures = ["rainfall_mm", "temperature_min_c", "temperature_max_c", "temperature_mean_c", "humidity_mean",
                "severe_weather"]
    rows = (weather.filter(F.col("observation_date").between(F.lit(d1), F.lit(d2)))
            .withColumn("spot_key", spot_key(F.col("spot")))
            .join(placed.select(*SPOT), SPOT_L, "left_semi"))
    # Repeated rows count once; differing rows of one day are resolved to one of them.
    return (rows.groupBy(*SPOT, "observation_date")
            .agg(F.max(F.struct(*measures)).alias("_m"))
            .select(*SPOT, "observation_date", *[F.col(f"_m.{m}").alias(m) for m in measures]))


def _named(species: DataFrame, text: str | None) -> DataFrame:
    """Species whose common or scientific name contains the text, in any case."""
    pattern = "%" + (text or "").lower().replace("\\", "\\\\") + "%"  # a backslash stands for itself
    return species.filter(F.lower(F.col("common_name")).like(pattern) | F.lower(F.col("scientific_name")).like(pattern))


def species_search(public: DataFrame, text: str = "", limit: int = 20, migration: DataFrame | None = None,
                   verdict_class: str | None = None) -> DataFrame:
    """One page of public species whose common or scientific name contains ``text`` (any case).

    With ``verdict_class``, only species that carry this migration class at some spot in ``migration``.
    """
    if not 1 <= int(limit) <= 100:
        raise ValueError(f"limit must be within 1..100, got {limit}")
    hits = _named(public, text)
    if (verdict_class or "").strip():
        hits = hits.join(_of_class(migration, verdict_class), "scientific_name", "left_semi")
    page = hits.orderBy("common_name", "scientific_name").limit(int(limit))  # each task sends only its first few
    w = Window.orderBy("common_name", "scientific_name")
    return page.select(F.row_number().over(w).alias("position"), "scientific_name", "common_name", "category")


def species_spot_count(public: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    """Per public species: placed spots where it was detected and its detections there."""
    counts = pub_rollup.groupBy("scientific_name").agg(F.count(F.lit(1)).alias("spot_count"),
                                                       F.sum("detection_count").alias("detections"))
    return public.select("scientific_name").join(counts, "scientific_name", "left").select(
        "scientific_name", F.coalesce("spot_count", F.lit(0)).cast("long").alias("spot_count"),
        F.coalesce("detections", F.lit(0)).cast("long").alias("detections"))


def species_document(public: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    """One nested record per public species with its per-spot detections."""
    spots = (pub_rollup.groupBy("scientific_name")
             .agg(F.count(F.lit(1)).alias("spot_count"), F.sum("detection_count").alias("detections"),
                  F.array_sort(F.collect_list(F.struct(
                      (F.lit(0) - F.col("detection_count")).alias("_neg"), "project", "spot_key",
                      "detection_count"))).alias("_s")))
    return (public.join(spots, "scientific_name", "left")
            .select("scientific_name", "common_name", "category",
                    F.coalesce("spot_count", F.lit(0)).cast("long").alias("spot_count"),
                    F.coalesce("detections", F.lit(0)).cast("long").alias("detections"),
                    F.transform(F.coalesce("_s", F.array()), lambda s: F.struct(
                        s["project"].alias("project"), s["spot_key"].alias("spot_key"),
                        s["detection_count"].alias("detection_count"))).alias("spots")))


def species_showcase(public: DataFrame, pub_rollup: DataFrame, placed: DataFrame, migration: DataFrame,
                     best: DataFrame, text: str | None = None, verdict_class: str | None = None) -> DataFrame:
    """Public species with their migration classes, spread over the spots and best call snippet.

    text: only species with this text in a name. verdict_class: only species that have this migration
    class at some placed spot. Case and outer white space of both don't matter; blank means not given.
    """
    text, verdict_class = (text or "").strip(), (verdict_class or "").strip().lower()
    classes = (migration.filter(F.col("migration_class").isNotNull()).join(placed, SPOT_L, "left_semi")
               .groupBy("scientific_name")
               .agg(F.array_sort(F.collect_set(F.lower("migration_class"))).alias("migration_classes")))
    shown = (_named(public, text) if text else public).join(classes, "scientific_name", "left").withColumn(
        "migration_classes", F.coalesce("migration_classes", F.array().cast("array<string>")))
    if verdict_class:
        shown = shown.filter(F.array_contains("migration_classes", verdict_class))
    snippet = best.select("scientific_name", F.col("snippet_file").alias("best_snippet_file"),
                          *(F.col(c).alias(f"best_{c}") for c in ("project", "spot_key", "confidence",
                                                                  "snippet_start", "snippet_end")))
    return (shown.join(species_spot_count(public, pub_rollup), "scientific_name")
            .join(snippet, "scientific_name", "left")
            .select("scientific_name", "common_name", "category", "migration_classes", "spot_count", "detections",
                    "best_snippet_file", "best_project", "best_spot_key", "best_confidence", "best_snippet_start",
                    "best_snippet_end"))


#: What a spot and species record tells of its audio snippet.
SNIPPET = ("snippet_file", "confidence", "detection_start", "detection_end", "snippet_start", "snippet_end")


def species_at_spot(pub_rollup: DataFrame, placed: DataFrame, dim: DataFrame, daily: DataFrame, ranks: DataFrame,
                    migration: DataFrame, snippets: DataFrame, start=None, end=None) -> DataFrame:
    """The whole record of each public species at each placed spot.

    Counts, days and dates cover the window from start to end, both included and either optional;
    species without a detection in it are left out. Rank, confidence, hours, months, migration class and
    snippet are those of all time.
    """
    if start is not None and end is not None:
        check_window(start, end)
    days = daily
    if start is not None:
        days = days.filter(F.col("observation_date") >= F.lit(_as_date(start)))
    if end is not None:
        days = days.filter(F.col("observation_date") <= F.lit(_as_date(end)))
    key = list(SPOT_SPECIES)
    counts = days.groupBy(*key).agg(
        F.sum("detection_count").alias("detection_count"), F.count("*").alias("active_days"),
        F.min("observation_date").alias("first_detection_date"), F.max("observation_date").alias("last_detection_date"),
        F.array_sort(F.collect_list(date_pairs(days))).alias("daily_counts"))
    always = pub_rollup.select(*key, "average_confidence", "maximum_confidence", "hourly_counts")
    return (always.join(counts, key)
            .join(monthly_counts(daily), key)
            .join(ranks.select(*key, "activity_rank"), key)
            .join(migration.select(*key, "migration_class", "metrics"), key)
            .join(snippets.select(*key, F.struct(*SNIPPET).alias("snippet")), key, "left")
            .join(placed.select(*SPOT, "name"), SPOT_L)
            .join(dim.select("scientific_name", "common_name", "category"), "scientific_name", "left")
            .select(*key, "name", "common_name", "category", "detection_count", "active_days", "first_detection_date",
                    "last_detection_date", "daily_counts", "activity_rank", "average_confidence", "maximum_confidence",
                    "hourly_counts", "monthly_counts", "migration_class", "metrics", "snippet"))


def export_spot_features(placed: DataFrame, spots: DataFrame) -> DataFrame:
    """Placed spots as GeoJSON point features (one JSON text per spot)."""
    props = F.struct("project", "spot_key", F.col("name"), "species_richness", "total_detections", "geo_key")
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit("Point").alias("type"),
                                F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
                       props.alias("properties"))
    return (placed.join(spots.select(*SPOT, "species_richness", "total_detections"), SPOT_L, "left")
            .select(*SPOT, F.to_json(feature).alias("feature")))


def spot_monthly_activity(daily: DataFrame, pub_rollup: DataFrame) -> DataFrame:
    """Per placed spot and month: detections, active days and distinct public species.

    Built from the daily grain (already aggregated), two levels deep, so no row
    replication for several distinct counts is needed.
    """
    keys = pub_rollup.select(*SPOT_SPECIES)
    days = (daily.join(keys, list(SPOT_SPECIES), "left_semi")
            .withColumn("month", F.date_format("observation_date", "yyyy-MM")))
    per_species = (days.groupBy(*SPOT, "month", "scientific_name")
                   .agg(F.sum("detection_count").alias("_n")))
    per_month = (per_species.groupBy(*SPOT, "month")
                 .agg(F.sum("_n").cast("long").alias("detections"), F.count(F.lit(1)).alias("species")))
    active = (days.select(*SPOT, "month", "observation_date").distinct()
              .groupBy(*SPOT, "month").agg(F.count(F.lit(1)).alias("active_days")))
    return (per_month.join(active, [*SPOT_L, "month"])
            .select(*SPOT, "month", "detections", "active_days", "species"))


def species_first_records(pub_rollup: DataFrame) -> DataFrame:
    """Per project and public species: first and last detection date, and the spot of the first."""
    first = F.min_by("spot_key", F.struct("first_detection_date", "spot_key"))
    return (pub_rollup.groupBy("project", "scientific_name")
            .agg(F.min("first_detection_date").alias("first_detected"),
                 F.max("last_detection_date").alias("last_detected"),
                 first.alias("first_spot"), F.count(F.lit(1)).alias("spots")))
