"""Comparisons across the network: richness at equal effort, and what a species does over all spots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.operators.rollups import SPOT, SPOT_SPECIES


def comparable_richness(placed: DataFrame, spots: DataFrame, inventory: DataFrame, daily: DataFrame, days: int = 10) -> DataFrame:
    """Species to expect at each spot in equally many days, and the likely total with those still unheard.

    expected_species is the mean over all choices of `days` recording days: a species heard on q of D days is
    missed with the chance that all chosen ones are among the other D - q. It is null where a spot has fewer days.
    estimated_total adds the bias-corrected Chao2 estimate of unheard species, from those heard on one and on two days.
    """
    heard = inventory.select(*SPOT_SPECIES).join(daily, list(SPOT_SPECIES)).groupBy(*SPOT_SPECIES).agg(F.count("*").alias("q"))
    active = placed.select(*SPOT).join(spots.select(*SPOT, F.col("active_days").alias("days")), list(SPOT))
    d, q = F.col("days"), F.col("q")
    missed = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), F.lit(1.0), lambda p, i: p * F.greatest(d - q - i, F.lit(0)) / (d - i))
    once, twice = (F.count_if(q == n) for n in (1, 2))
    rows = active.join(heard, list(SPOT), "left").groupBy(*SPOT, "days").agg(
        F.count("q").alias("observed"), F.when(d >= days, F.coalesce(F.sum(F.when((d >= days) & q.isNotNull(), 1 - missed)), F.lit(0.0))).alias("expected_species"),
        (F.count("q") + (d - 1) / d * once * (once - 1) / (2 * (twice + 1))).alias("estimated_total"))
    return rows.select(*SPOT, "days", "observed", "expected_species", "estimated_total")


def busy_hours(counts: Column) -> Column:
    """Hours with at least half the count of the busiest one, as joined ranges such as '05:00–09:00, 16:00–17:00'."""
    busy = lambda hour: F.coalesce(F.get(counts, hour), F.lit(0)) * 2 >= F.array_max(counts)
    hours = F.sequence(F.lit(0), F.lit(23))
    starts = F.filter(hours, lambda h: busy(h) & ((h == 0) | ~busy(h - 1)))
    ends = F.filter(hours, lambda h: busy(h) & ((h == 23) | ~busy(h + 1)))
    clock = lambda hour: F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))
    ranges = F.zip_with(starts, ends, lambda a, b: F.concat(clock(a), F.lit("–"), clock(b + 1)))
    return F.when(F.array_max(counts) > 0, F.array_join(ranges, ", "))


def busy_months(counts: Column) -> Column:
    """Months with at least half the count of the busiest one, such as 'Apr, May'; null without any."""
    names = F.array(*map(F.lit, ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")))
    busy = F.filter(names, lambda _, i: F.get(counts, i) * 2 >= F.array_max(counts))
    return F.when(F.array_max(counts) > 0, F.array_join(busy, ", "))


def with_defaults(metrics: Column, **defaults: Column) -> Column:
    """A map of texts with further entries where it lacks their key and they are known."""
    known = F.map_filter(F.create_map(*(part for name, value in defaults.items() for part in (F.lit(name), value))),
                         lambda k, v: v.isNotNull() & ~F.map_contains_key(metrics, k))
    return F.map_concat(metrics, known)


def species_metrics(profiles: DataFrame) -> DataFrame:
    """What a species page lists: mean migration metrics, and migration class, calling hours and season unless among them."""
    numbers = F.transform_values("metrics", lambda k, v: F.round(v, 4).cast("string"))
    return profiles.select("scientific_name", "common_name", with_defaults(
        numbers, migration=F.col("migration_class"), activity_hours=F.col("activity_hours"), seasonality=busy_months(F.col("month_counts"))).alias("metrics"))


def species_profile(public: DataFrame, rollup: DataFrame, daily: DataFrame, migration: DataFrame, placed: DataFrame) -> DataFrame:
    """Migration class, calling hours, seasonal counts and mean migration metrics of each public species.

    `rollup` holds the public species at placed spots. The class is the one most spots have, the smallest of equally common ones.
    """
    name = "scientific_name"
    here = lambda rows: rows.join(placed.select(*SPOT), list(SPOT), "left_semi")
    hours = rollup.groupBy(name).agg(F.array(*(F.sum(F.col("hourly_counts")[h]) for h in range(24))).alias("hourly_counts"))
    months = here(daily).groupBy(name).agg(F.array(*(
        F.coalesce(F.sum(F.when(F.month("observation_date") == m, F.col("detection_count"))), F.lit(0)) for m in range(1, 13))).alias("month_counts"))
    verdicts = here(migration)
    label = F.lower("migration_class").alias("label")
    classes = (verdicts.filter("migration_class is not null").groupBy(name, label).agg(F.count("*").alias("n"))
               .groupBy(name).agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("migration_class")))
    keys = ("sci", "kurtosis", "pmr")
    means = F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*(F.avg(F.try_element_at("metrics", F.lit(k))) for k in keys)))
    metrics = verdicts.groupBy(name).agg(F.map_filter(means, lambda k, v: v.isNotNull()).alias("metrics"))
    joined = public
    for part in (hours, months, classes, metrics):
        joined = joined.join(part, name, "left")
    return joined.select(name, "common_name", "category", "migration_class", busy_hours(F.col("hourly_counts")).alias("activity_hours"),
                         "hourly_counts", "month_counts", F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"))
