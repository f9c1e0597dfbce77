"""Publishing: repeatable passes, per-project replacement, pruning and dry runs."""

from __future__ import annotations

import os
import tempfile

import pytest

from chorus.plans import publish


@pytest.fixture(scope="module")
def published(spark, sf001):
    out = tempfile.mkdtemp(prefix="catalogue-")
    first = publish.index_all_projects(spark, sf001, out)
    return out, first


def _snapshot(spark, out):
    tables = {}
    for name in publish.REPORTED_TABLES:
        df = publish.published_table(spark, out, name)
        tables[name] = sorted(map(tuple, df.collect())) if df is not None else []
    return tables


def test_pass_counts_match_published_rows(spark, published):
    out, first = published
    counts = {r.project: r for r in first.counts.collect()}
    assert counts
    for name in publish.REPORTED_TABLES:
        df = publish.published_table(spark, out, name)
        per = {r.project: r["count"] for r in df.groupBy("project").count().collect()}
        for project, row in counts.items():
            assert row[name] == per.get(project, 0)


def test_second_pass_is_identical(spark, sf001, published):
    out, _ = published
    before = _snapshot(spark, out)
    publish.index_all_projects(spark, sf001, out)
    assert _snapshot(spark, out) == before


def test_dry_run_with_nothing_published(spark, sf001, published):
    _, first = published
    counts = {r.project: r for r in first.counts.collect()}
    for r in publish.dry_run_index(spark, sf001).collect():
        assert r.would_delete == 0
        expected = counts[r.project][r.table_name] if r.project in counts else 0
        assert r.would_write == expected


def test_unsafe_name_is_refused(spark, sf001):
    with pytest.raises(publish.UnsafeProjectError):
        publish.index_one_project(spark, sf001, "../etc", tempfile.mkdtemp(prefix="catalogue-"))


def test_each_project_has_few_files_however_many_tasks_write(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 10).selectExpr("id", "concat('survey-', id % 30) AS project")
    written = publish.write_tables({"lines": rows}, str(tmp_path))["lines"]
    assert written.count() == 3000 and written.select("project").distinct().count() == 30
    assert len(list(tmp_path.glob("lines/project=*/*.parquet"))) < 2 * 30
