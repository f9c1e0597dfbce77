"""Hand-counted expectations on the in-memory fixture (see fixture_tables)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chorus.functions.text import spot_key, spot_key_usable
from chorus.operators import clean as C
from chorus.operators import projects, rollups
from chorus.operators.species import project_names
from chorus.plans.catalogue import Catalogue
from fixture_tables import LINES, build, detection_rows


@pytest.fixture(scope="module")
def cat(spark):
    return Catalogue(spark, tables=build(spark))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_public_projects(spark, cat):
    assert {r.project for r in cat.public_projects.collect()} == {"demo"}
    rejected = {r.project: r.reason for r in projects.rejected_projects(cat.raw.project_meta).collect()}
    assert rejected == {"broken": "unreadable_meta"}


def test_clean_rows(cat):
    got = sorted(r.line_no for r in cat.clean.collect())
    assert got == [1, 2, 3, 4, 10, 11]


def test_gate_counts(cat):
    gate = by_key(C.conservation_gate(cat.categorised), "project", "gate_category")
    assert gate[("demo", "LC")].lines == 9 and gate[("demo", "LC")].kept
    assert gate[("demo", "NT")].lines == 1
    assert gate[("demo", "EN")].lines == 1 and not gate[("demo", "EN")].kept
    assert gate[("demo", "UNKNOWN")].lines == 1 and not gate[("demo", "UNKNOWN")].kept


def test_usable_rows(cat):
    (r,) = C.usable_rows(cat.categorised).collect()
    assert (r.gated_in, r.usable, r.bad_spot, r.bad_date, r.bad_species, r.bad_confidence) == (10, 7, 1, 1, 0, 1)


def test_spot_rollup(cat):
    spots = by_key(cat.spots, "spot_key")
    a, b = spots[("sitea",)], spots[("siteb",)]
    assert a.spot_label == "Site A"
    assert a.label_variants == ["SITEA", "Site A", "site a"]
    assert (a.species_richness, a.total_detections, a.active_days, a.recording_count) == (2, 4, 2, 3)
    assert (a.first_recording_date, a.last_recording_date) == (dt.date(2025, 4, 10), dt.date(2025, 4, 11))
    assert (a.confidence_floor, a.heterogeneous_floor) == (0.25, False)
    assert (b.total_detections, b.species_richness, b.confidence_floor, b.heterogeneous_floor) == (2, 1, 0.40, True)


def test_spot_species_rollup(cat):
    rows = by_key(cat.spot_species, "spot_key", "scientific_name")
    peafowl = rows[("sitea", "Pavo cristatus")]
    assert peafowl.detection_count == 3 and peafowl.active_days == 2
    assert peafowl.common_name == "Indian Peafowl"
    assert peafowl.average_confidence == pytest.approx(0.8) and peafowl.maximum_confidence == 0.9
    assert peafowl.iucn_category == "LC"
    assert rows[("sitea", "Orthotomus sutorius")].iucn_category == "NT"
    warbler = rows[("siteb", "Phylloscopus humei")]
    assert warbler.iucn_category == "lc"  # the line's own value, case kept
    assert warbler.average_confidence == pytest.approx(0.55)


def test_hourly_counts(cat):
    rows = by_key(cat.spot_species, "spot_key", "scientific_name")
    h = rows[("sitea", "Pavo cristatus")].hourly_counts
    assert len(h) == 24 and h[6] == 2 and h[17] == 1 and sum(h) == 3
    w = rows[("siteb", "Phylloscopus humei")].hourly_counts
    assert w[5] == 1 and sum(w) == 1  # the line with hour 24 counts as a detection, not an hour


def test_activity_rank_and_daily(cat):
    ranks = by_key(cat.activity_rank, "spot_key", "scientific_name")
    assert ranks[("sitea", "Pavo cristatus")].activity_rank == 1
    assert ranks[("sitea", "Orthotomus sutorius")].activity_rank == 2
    daily = by_key(cat.daily, "spot_key", "scientific_name", "observation_date")
    assert daily[("sitea", "Pavo cristatus", dt.date(2025, 4, 10))].detection_count == 2
    assert len(daily) == 4


def test_monthly_boundary(spark):
    lines = [(1, "Pavo cristatus", "P", 0.9, "a.wav", "S", "2025-12-30", 6, 0.0, 0.25, "LC"),
             (2, "Pavo cristatus", "P", 0.8, "b.wav", "S", "2026-01-02", 6, 0.0, 0.25, "LC"),
             (3, "Pavo cristatus", "P", 0.7, "c.wav", "S", "2025-12-31", 6, 0.0, 0.25, "LC")]
    cat = Catalogue(spark, tables=build(spark, detection_rows(lines)))
    (row,) = rollups.monthly_counts(cat.daily).collect()
    assert [(m.month, m["count"]) for m in row.monthly_counts] == [("2025-12", 2), ("2026-01", 1)]


def test_reappended_copies_change_nothing(spark, cat):
    # The same lines appended again later (new line numbers, later arrival) are copies.
    again = detection_rows(LINES, offset_minutes=1000, line_offset=100)
    doubled = Catalogue(spark, tables=build(spark, detection_rows() + again))
    cols = ["project", "spot_key", "scientific_name", "detection_count", "average_confidence", "iucn_category"]
    assert sorted(doubled.spot_species.select(cols).collect()) == sorted(cat.spot_species.select(cols).collect())


def test_laws(cat):
    assert rollups.reconcile(cat.spots, cat.spot_species, cat.daily, cat.clean).count() == 0
    sensitive = cat.clean.filter(F.upper(F.trim("category")).isin(*C.DROPPED_CATEGORIES)).count()
    assert sensitive == 0


def test_recordings_use_clean_names(cat):
    recs = by_key(cat.recordings, "spot_key", "filename")
    assert set(recs) == {("sitea", "SITEA_20250410_060000.wav"), ("sitea", "SITEA_20250411_170000.wav"),
                         ("siteb", "SITEB_20250410_050000.wav")}
    rec = recs[("sitea", "SITEA_20250411_170000.wav")]
    assert rec.detections == 2 and rec.hour == 17
    assert rec.audio_id.startswith("aud_") and len(rec.audio_id) == 28


def test_colocated_spots(spark):
    from chorus.operators import places
    # Both made-up spots report the same recorder position.
    geo = [("demo", "job-1", 0, "Site A", 28.541, 77.1695), ("demo", "job-1", 1, "Site B", 28.541, 77.1695)]
    cat = Catalogue(spark, tables=build(spark, extra={"geo_points": geo}))
    (row,) = places.colocated_spots(cat.placed).collect()
    assert (row.geo_key, row.spot_count, row.spots) == ("28.54100:77.16950", 2, ["demo/sitea", "demo/siteb"])


def test_spot_text_is_folded_once_to_filter_lines(spark):
    lines = spark.createDataFrame([("Site A",)], "spot string")

    def folds(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("translate(")

    key = lines.select(spot_key(F.col("spot")).alias("spot_key"))
    assert folds(key.filter(spot_key_usable(F.col("spot_key"))).select(F.lit(1))) <= folds(key)


@pytest.mark.parametrize("key, usable", [("sitea", True), ("", False), ("nan", False), ("none", False), (None, False)])
def test_usable_spot_keys(spark, key, usable):
    (row,) = spark.createDataFrame([(key,)], "spot_key string").select(spot_key_usable(F.col("spot_key")).alias("ok")).collect()
    assert row.ok is usable


def test_spot_summary_counts_labels_and_files(spark):
    lines = [("demo", "a", label, name, dt.date(2025, 1, day), floor) for label, name, day, floor in
             [("B", "1.wav", 3, 0.1), ("A", "1.wav", 2, None), ("B", "2.wav", 5, 0.2), ("A", None, 4, 0.1), ("C", "2.wav", 1, 0.1)]]
    clean = spark.createDataFrame(lines, "project string, spot_key string, spot_label string, filename string, observation_date date, min_confidence double")
    clean = clean.withColumn("scientific_name", F.lit("Turdus merula"))
    daily = rollups.spot_species_daily(clean)
    nothing = spark.createDataFrame([], "project string, spot_key string, file_count bigint")
    spots = rollups.spot_rollup(clean, daily.select(*rollups.SPOT_SPECIES).distinct(), daily, nothing)
    # Lines are only summed: an aggregate that keeps their texts would sort them all.
    assert "mode(" not in spots._jdf.queryExecution().optimizedPlan().toString()
    (row,) = spots.collect()
    assert (row.spot_label, row.label_variants) == ("A", ["A", "B", "C"])
    assert (row.total_detections, row.recording_count, row.active_days) == (5, 2, 5)
    assert (row.first_recording_date, row.last_recording_date) == (dt.date(2025, 1, 1), dt.date(2025, 1, 5))
    assert (row.confidence_floor, row.heterogeneous_floor) == (0.2, True)


def test_species_names_come_from_the_spot_rows(spark):
    rows = spark.createDataFrame([("demo", "a", "x", "First", None), ("demo", "b", "x", "Second", "LC"), ("demo", "c", "x", None, "NT"),
                                  ("demo", "a", "y", None, None)],
                                 "project string, spot_key string, scientific_name string, common_name string, iucn_category string")
    got = {r.scientific_name: (r.common_name, r.category) for r in project_names(rows).collect()}
    assert got == {"x": ("First", "LC"), "y": (None, None)}
