"""Richness at equal effort and species profiles, against plain Python."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from chorus.operators import profiles
from chorus.plans import queries as q


def test_expected_species_over_all_choices_of_days(spark):
    heard = {"a": {1}, "b": {1, 2, 3}, "c": {4, 5}, "d": {6}, "e": {1, 2, 3, 4, 5, 6}}
    place = spark.createDataFrame([("p", "s", 6), ("p", "quiet", 6), ("p", "short", 2)], "project string, spot_key string, active_days long")
    daily = spark.createDataFrame([("p", "s", n, d) for n, days in heard.items() for d in days], "project string, spot_key string, scientific_name string, day int")
    got = {r.spot_key: r for r in profiles.comparable_richness(place, place, daily.drop("day").distinct(), daily, days=3).collect()}
    choices = list(combinations(range(1, 7), 3))
    mean = sum(sum(bool(days & set(c)) for days in heard.values()) for c in choices) / len(choices)
    assert abs(got["s"].expected_species - mean) < 1e-9 and got["s"].observed == 5
    assert abs(got["s"].estimated_total - (5 + 5 / 6 * 2 / 4)) < 1e-9
    assert tuple(got["quiet"])[2:] == (6, 0, 0.0, 0.0) and tuple(got["short"])[2:] == (2, 0, None, 0.0)


def test_busy_hours(spark):
    def text(**counts):
        row = spark.createDataFrame([([counts.get(f"h{h}", 0) for h in range(24)],)], "c array<bigint>")
        return row.select(profiles.busy_hours(F.col("c"))).first()[0]

    assert text(h5=4, h6=2, h7=9, h8=5, h16=5) == "07:00–09:00, 16:00–17:00"
    assert text(h0=1, h22=1, h23=1) == "00:00–01:00, 22:00–24:00" and text() is None


def test_metrics_take_defaults_only_where_they_lack_a_key(spark):
    row = spark.createDataFrame([({"migration": "own"}, "resident", None, [0, 4, 2, 1] + [0] * 8)],
                                "m map<string,string>, c string, h string, months array<bigint>")
    found = row.select(profiles.with_defaults(F.col("m"), migration=F.col("c"), activity_hours=F.col("h"),
                                              seasonality=profiles.busy_months(F.col("months")))).first()[0]
    assert found == {"migration": "own", "seasonality": "Feb, Mar"}


def test_profiles_agree_with_counts(spark, sf001):
    totals = q._cat(spark, sf001).placed_public_rollup.groupBy("scientific_name").agg(F.sum("detection_count").alias("n"))
    counts = {r.scientific_name: r.n for r in totals.collect()}
    rows = q.species_profile(spark, sf001).collect()
    assert {r.scientific_name: sum(r.month_counts) for r in rows} == counts
    assert any(r.metrics for r in rows) and any(r.migration_class for r in rows)
