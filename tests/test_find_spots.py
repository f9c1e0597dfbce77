"""Spots by several conditions, and links of unlisted jobs, on hand-counted rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.operators import jobs, questions
from chorus.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def spots(spark):
    day = lambda d: dt.date(2025, 4, d)
    placed = spark.createDataFrame([("p", s, s.upper(), 1.0, 2.0) for s in "abc"],
                                   "project string, spot_key string, name string, lat double, lon double")
    daily = spark.createDataFrame([("p", "a", "X", day(1), 5), ("p", "a", "X", day(3), 2), ("p", "b", "X", day(3), 4),
                                   ("p", "c", "Y", day(2), 9)],
                                  "project string, spot_key string, scientific_name string, observation_date date, detection_count long")
    rollup = daily.groupBy("project", "spot_key", "scientific_name").agg({"detection_count": "sum"}).withColumnRenamed(
        "sum(detection_count)", "detection_count")
    migration = spark.createDataFrame([("p", "a", "X", "Resident"), ("p", "b", "X", "resident "), ("p", "c", "Y", "Migratory")],
                                      "project string, spot_key string, scientific_name string, migration_class string")
    return placed, rollup, daily, migration


def found(df):
    return [(r.spot_key, r.detection_count, r.active_days, r.activity_rank) for r in df.orderBy("activity_rank").collect()]


def test_conditions_hold_together(spots):
    assert found(questions.find_spots(*spots, "X", "resident")) == [("a", 7, 2, 1), ("b", 4, 1, 2)]
    assert found(questions.find_spots(*spots, "X", "Resident", "2025-04-02")) == [("b", 4, 1, 1), ("a", 2, 1, 2)]
    assert found(questions.find_spots(*spots, "X", end="2025-04-02")) == [("a", 5, 1, 1)]
    assert found(questions.find_spots(*spots, "X", "Migratory")) == []
    assert found(questions.find_spots(*spots, verdict_class="migratory")) == [("c", None, None, 1)]
    assert len(found(questions.find_spots(*spots, verdict_class=" "))) == 3
    assert questions.commonest_species(spots[3], spots[0], "Resident") == "X"


def test_dates_need_a_species_and_an_order(spots):
    with pytest.raises(ValueError):
        questions.find_spots(*spots, start="2025-04-01")
    with pytest.raises(ValueError):
        questions.find_spots(*spots, "X", start="2025-04-02", end="2025-04-01")


def test_links_of_unlisted_jobs(spark):
    """The hashes are made up for the test."""
    share = lambda h, expire=0: ("birdnet", h, "/x", expire, False)
    schema = SCHEMAS["job_manifests"]
    row = lambda project, job, shares: tuple({"project": project, "script": "birdnet", "job_id": job, "shares": shares}.get(f.name) for f in schema)
    manifests = spark.createDataFrame([row("open", "1", [share("aa")]), row("open", "2", [share("bb"), share("bb"), share("cc", 99), share(" ")]),
                                       row("closed", "3", [share("dd", None), share("ee", 101)])], schema)
    listed = spark.createDataFrame([("open", "birdnet", "1")], "project string, script string, job_id string")
    got = jobs.exposed_shares(manifests, spark.createDataFrame([("open",)], "project string"), listed, 100)
    assert sorted((r["hash"], r["reason"]) for r in got.collect()) == [("bb", "not_listed"), ("dd", "not_public"), ("ee", "not_public")]
