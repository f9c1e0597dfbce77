"""Publishing semantics on the hand-built store: deletes, stored positions, pruning, dry runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chorus.plans import publish
from chorus.plans import queries as q
from chorus.sources.tables import MissingColumnsError, SCHEMAS
from fixture_tables import LINES, build, detection_rows


def write_store(spark, tables) -> str:
    root = tempfile.mkdtemp(prefix="store-")
    for name in SCHEMAS:
        getattr(tables, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def keys(spark, out, table):
    df = publish.published_table(spark, out, table)
    return set() if df is None else {tuple(r) for r in df.select(*publish.TABLE_KEYS[table]).collect()}


def test_pass_deletes_rows_no_longer_produced_and_keeps_positions(spark):
    out = tempfile.mkdtemp(prefix="catalogue-")
    first = write_store(spark, build(spark))
    publish.index_all_projects(spark, first, out)
    assert ("demo", "siteb", "Phylloscopus humei") in keys(spark, out, "spot_species")
    assert keys(spark, out, "spots") == {("demo", "sitea"), ("demo", "siteb")}

    # Site B's lines disappear and the position file of the job is gone.
    without_b = [line for line in LINES if line[5] != "Site B"]
    second = write_store(spark, build(spark, detection_rows(without_b), extra={"geo_points": []}))
    report = {(r.project, r.table_name): r for r in publish.dry_run_index(spark, second, out).collect()}
    assert report[("demo", "spot_species")].would_delete == 1
    assert report[("demo", "spots")].would_delete == 1

    publish.index_all_projects(spark, second, out)
    assert ("demo", "siteb", "Phylloscopus humei") not in keys(spark, out, "spot_species")
    spots = publish.published_table(spark, out, "spots").collect()
    assert [(r.spot_key, r.lat, r.lon) for r in spots] == [("sitea", 28.541, 77.1695)]  # stored position kept


def test_published_jobs_link_to_their_open_shares(spark):
    """The hashes are made up for the test."""
    job = lambda name, share: ("demo", "birdnet", name, None, None, ["Site A"], None, None, [], [share], [], [])
    manifests = [job("job-1", ("birdnet", "open1", "/x", 0, False)), job("job-2", ("birdnet", "past2", "/x", 1, False))]
    root = write_store(spark, build(spark, extra={"job_manifests": manifests}))
    out = tempfile.mkdtemp(prefix="catalogue-")
    publish.index_all_projects(spark, root, out, share_base="https://shares.example/")
    links = {r.job_id: r.url for r in publish.published_table(spark, out, "jobs").collect()}
    assert links == {"job-1": "https://shares.example/share/open1", "job-2": None}


def test_ingest_names_missing_columns(spark):
    root = write_store(spark, build(spark))
    broken = tempfile.mkdtemp(prefix="store-")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        if name == "detections":
            df = df.drop("hour", "spot")
        df.write.parquet(os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(MissingColumnsError, match="spot, .*hour|hour, .*spot|spot, hour"):
        q.ingest_detections(spark, broken)


def test_approx_richness_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {(r.project, r.month): r for r in q.approx_species_richness(spark, root).collect()}
    clean = q._cat(spark, root).clean.withColumn("month", F.date_format("observation_date", "yyyy-MM"))
    exact = (clean.groupBy("project", "month")
             .agg(F.count_distinct("scientific_name").alias("s"), F.count_distinct("filename").alias("f"))
             .collect())
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.project, r.month)]
        for got, want in ((e.est_species, r.s), (e.est_recordings, r.f)):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def test_pass_report_counts_deletes(spark):
    out = tempfile.mkdtemp(prefix="catalogue-")
    first = publish.index_all_projects(spark, write_store(spark, build(spark)), out)
    assert {r.deleted for r in first.report.collect()} == {0}
    without_b = [line for line in LINES if line[5] != "Site B"]
    second = publish.index_all_projects(spark, write_store(spark, build(spark, detection_rows(without_b))), out)
    report = {(r.project, r.table_name): r for r in second.report.collect()}
    assert report[("demo", "spot_species")].deleted == 1
    assert report[("demo", "daily")].deleted == 1
    assert report[("demo", "spot_species")].written == 2


def test_species_dictionary_keeps_later_project_value_on_single_reindex(spark):
    # Two made-up projects share one species with different common names; 'zeta' is later.
    out = tempfile.mkdtemp(prefix="catalogue-")
    lines = [(1, "Pavo cristatus", "Alpha name", 0.9, "a.wav", "Site A", "2025-04-10", 6, 0.0, 0.25, "LC")]
    zlines = [(1, "Pavo cristatus", "Zeta name", 0.9, "z.wav", "Site A", "2025-04-10", 6, 0.0, 0.25, "LC")]
    meta = [("alpha", '{"is_public": true}', None), ("zeta", '{"is_public": true}', None)]
    geo = [("alpha", "job-1", 0, "Site A", 1.0, 1.0), ("zeta", "job-1", 0, "Site A", 2.0, 2.0)]
    jobs = [(p, "birdnet", "job-1", None, None, [], None, None, [], [], [], []) for p in ("alpha", "zeta")]
    rows = detection_rows(lines, project="alpha") + detection_rows(zlines, project="zeta")
    store = write_store(spark, build(spark, rows, extra={"project_meta": meta, "geo_points": geo,
                                                         "job_manifests": jobs}))
    publish.index_all_projects(spark, store, out)
    publish.index_one_project(spark, store, "alpha", out)
    (row,) = publish.published_species(spark, out).collect()
    assert (row.common_name, row.source_project) == ("Zeta name", "zeta")


def test_species_dictionary_never_deletes(spark):
    out = tempfile.mkdtemp(prefix="catalogue-")
    publish.index_all_projects(spark, write_store(spark, build(spark)), out)
    without_b = [line for line in LINES if line[5] != "Site B"]
    publish.index_all_projects(spark, write_store(spark, build(spark, detection_rows(without_b))), out)
    names = {r.scientific_name for r in publish.published_species(spark, out).collect()}
    assert "Phylloscopus humei" in names  # no longer detected, still in the dictionary
