"""Several passes that publish into one catalogue at the same time."""

from __future__ import annotations

import pytest
from fixture_tables import LINES, build, detection_rows
from test_publish_semantics import write_store

from chorus.plans import publish

NAMES = ("alpha", "beta", "gamma")


@pytest.fixture(scope="module")
def store(spark):
    meta = [(n, '{"is_public": true}', None) for n in NAMES]
    rows = [r for n in NAMES for r in detection_rows(project=n)]
    jobs = [(n, "birdnet", "job-1", None, None, [], None, None, [], [], [], []) for n in NAMES]
    geo = [(n, "job-1", 0, "Site A", 1.0, 1.0) for n in NAMES]
    return write_store(spark, build(spark, rows, extra={"project_meta": meta, "job_manifests": jobs, "geo_points": geo}))


def test_replaced_runs_are_listed(spark, store, tmp_path):
    out = str(tmp_path)
    publish.index_all_projects(spark, store, out)
    for _ in range(2):
        publish.index_one_project(spark, store, "alpha", out)
    (row,) = publish.unused_runs(spark, out).collect()
    assert (row["pass"], row.projects) == (2, ["alpha"])
