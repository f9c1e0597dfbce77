"""Publishing and streaming state on storage named by a URI, and project names that look like numbers."""

from __future__ import annotations

import json
import os

from fixture_tables import build, detection_rows
from test_publish_semantics import write_store

from chorus.operators import enrich, jobs, questions, registry
from chorus.plans import publish, queries


def test_published_under_a_uri(spark, sf001, tmp_path):
    out = (tmp_path / "catalogue").as_uri()
    counts = {r["project"]: r["spots"] for r in publish.index_all_projects(spark, sf001, out=out).counts.collect()}
    spots = publish.published_table(spark, out, "spots").groupBy("project").count().collect()
    assert {r["project"]: r["count"] for r in spots} == {p: n for p, n in counts.items() if n}
    assert spots and not os.path.exists("file:")


def test_new_files_are_seen(spark):
    root = write_store(spark, build(spark))
    before = queries.dedupe_detections(spark, root).count()
    more = spark.read.parquet(f"{root}/detections.parquet").limit(1).selectExpr("* except (filename)", "'later_20250101_000000.wav' as filename")
    more.write.mode("append").parquet(f"{root}/detections.parquet")
    assert queries.dedupe_detections(spark, root).count() == before + 1


def test_second_registration_conflicts(spark):
    rows = [("b1", 1, "p", "s", "n", None, 1.0, 2.0), ("b1", 2, "p", "s", "n", None, 1.0, 2.0), ("b1", 3, "", "s", "n", None, 1.0, 2.0)]
    table = spark.createDataFrame(rows, "batch_id string, row_no long, source_project_id string, source_spot_id string, "
                                        "name string, description string, latitude double, longitude double")
    first = registry.register_spots(table)
    assert {r.row_no: (r.status, r.reason) for r in first.collect()} == {
        1: ("created", None), 2: ("conflict", "already_registered"), 3: ("rejected", "blank_project")}
    again = registry.register_spots(table, first.filter("status = 'created'"))
    assert {r.status for r in again.collect()} == {"conflict", "rejected"}
    other = table.limit(1).selectExpr("* except (source_spot_id, row_no)", "'t' as source_spot_id", "9L as row_no")
    assert registry.register_spots(other, first.filter("status = 'created'")).first().canonical_row_no == 1


def test_text_that_only_looks_like_a_value(spark):
    values = spark.createDataFrame([("12:30",), ("2025-03-01T12:30:00Z",), ("junk",)], "t string")
    assert [r[0] is None for r in values.select(jobs.parse_timestamp(values.t)).collect()] == [True, False, True]
    numbers = spark.createDataFrame([("1d",), ("0x1p3",), (" 2.5e3 ",), ("-.5",), ("NaN",)], "t string")
    assert [r[0] for r in numbers.select(enrich.number(numbers.t)).collect()] == [None, None, 2500.0, -0.5, None]


def test_search_takes_a_backslash_as_it_is(spark):
    species = spark.createDataFrame([("A b", "back\\slash", "LC"), ("C d", "plain", "LC")],
                                    "scientific_name string, common_name string, category string")
    assert [r.common_name for r in questions.species_search(species, "k\\s").collect()] == ["back\\slash"]


def test_species_documents_write_nulls(spark, sf001, tmp_path):
    out = str(tmp_path / "documents")
    docs = queries.species_document(spark, sf001, out)
    line = spark.read.text(out).first()[0]
    assert set(json.loads(line)) == set(docs.columns)
