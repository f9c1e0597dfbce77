"""Catalogue questions checked against brute-force versions computed in pandas/DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from chorus.operators import questions
from chorus.plans import queries as q
from chorus.streaming import lateness

ROOT = "sf0.001"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, ROOT)


def test_recording_pages_match_one_global_numbering(spark, root):
    recs = q.spot_recordings(spark, root).toPandas()
    got = q.recording_pages(spark, root, 3).toPandas()
    con = duckdb.connect()
    con.register("r", recs)
    exp = con.execute("""
        SELECT project, spot_key, filename,
               row_number() OVER (PARTITION BY project, spot_key
                                  ORDER BY recorded_date DESC NULLS LAST, filename)::INT AS position,
               count(*) OVER (PARTITION BY project, spot_key) AS total FROM r""").df()
    m = exp.merge(got, on=["project", "spot_key", "filename"], suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got)
    assert (m.position_e == m.position_g).all() and (m.total_e == m.total_g).all()
    assert (m.page == (m.position_g - 1) // 3 + 1).all()
    assert (m.has_next == (m.page * 3 < m.total_g)).all()


def test_recording_pages_rejects_bad_size(spark, root):
    with pytest.raises(ValueError):
        q.recording_pages(spark, root, 0)


def test_modal_position_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.project, r.spot_key): r for r in q.modal_position(spark, root).collect()}
    files = q._cat(spark, root).audio_metadata.select("project", "spot_dir", "filename").toPandas()
    assert got and len(files) > 0
    con = duckdb.connect()
    con.execute(f"CREATE VIEW a AS SELECT * FROM read_parquet('{root}/audio_files.parquet')")
    exp = con.execute("""
        WITH f AS (SELECT DISTINCT project, spot_dir, filename, gps_lat AS lat, gps_lon AS lon FROM a
                   WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND NOT (gps_lat = 0 AND gps_lon = 0)
                     AND gps_lat BETWEEN -90 AND 90 AND gps_lon BETWEEN -180 AND 180),
             p AS (SELECT project, lower(replace(spot_dir, ' ', '')) AS spot_key, lat, lon, count(*) AS n
                   FROM f GROUP BY ALL)
        SELECT project, spot_key, first(struct_pack(lat, lon) ORDER BY n DESC, lat, lon) AS fix, sum(n) AS fixes,
               count(*) AS distinct_fixes FROM p GROUP BY ALL""").df()
    public = {r.project for r in q.public_projects(spark, root).collect()}
    for r in exp.itertuples():
        if r.project in public:
            g = got[(r.project, r.spot_key)]
            assert (g.fixes, g.distinct_fixes, g.lat, g.lon) == (r.fixes, r.distinct_fixes, r.fix["lat"], r.fix["lon"])


def test_spot_hourly_is_sum_of_public_species(spark, root):
    hourly = {(r.project, r.spot_key): r.hourly for r in q.spot_hourly(spark, root).collect()}
    rows = q._cat(spark, root).placed_public_rollup.select("project", "spot_key", "hourly_counts").collect()
    sums = {}
    for r in rows:
        acc = sums.setdefault((r.project, r.spot_key), [0] * 24)
        for h, v in enumerate(r.hourly_counts):
            acc[h] += v
    for key, vec in hourly.items():
        assert vec == sums.get(key, [0] * 24)


def test_top_species_and_competition_rank(spark, root):
    top = q.top_species(spark, root).toPandas()
    assert top.groupby(["project", "spot_key"]).position.max().le(8).all()
    ranks = q.competition_rank(spark, root).toPandas()
    for r in ranks.itertuples():
        assert r.competition_rank == 1 + (ranks.species_count > r.species_count).sum()


def test_species_search_page(spark, root):
    hits = q.species_search(spark, root, "A", 5).toPandas()
    assert list(hits.position) == list(range(1, len(hits) + 1)) and len(hits) <= 5
    everyone = q.public_species(spark, root).toPandas()
    match = everyone[everyone.common_name.str.lower().str.contains("a", regex=False)
                     | everyone.scientific_name.str.lower().str.contains("a", regex=False)]
    expected = match.sort_values(["common_name", "scientific_name"]).scientific_name.head(5).tolist()
    assert hits.scientific_name.tolist() == expected


def test_late_detections_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    clean = q._cat(spark, root).clean.toPandas().sort_values(["arrived_at", "source_file", "line_no"])
    best, late = None, set()
    import datetime as dt
    for r in clean.itertuples():
        if best is not None and dt.datetime.combine(r.observation_date, dt.time()) < \
                dt.datetime.combine(best, dt.time()) - dt.timedelta(hours=48):
            late.add((r.project, r.source_file, r.line_no))
        best = r.observation_date if best is None else max(best, r.observation_date)
    got = {(r.project, r.source_file, r.line_no) for r in q.late_detections(spark, root, 48).collect()}
    assert got == late


def test_lines_that_arrive_at_one_time_are_spread(spark):
    rows = spark.range(1000).selectExpr("'p' as project", "timestamp_ntz'2025-01-02' as arrived_at", "string(id % 7) as source_file", "id as line_no",
                                        "date_add(date'2025-01-01', int(id * 37 % 101)) as observation_date")
    ordered = sorted(rows.collect(), key=lambda r: (r.source_file, r.line_no))
    best = [None]
    for r in ordered:
        best.append(max(filter(None, (best[-1], r.observation_date))))
    got = lateness.earlier_max(rows, "observation_date", buckets=8)
    assert {r.line_no: r._earlier_max for r in got.collect()} == {r.line_no: b for r, b in zip(ordered, best)}


def test_job_params_merge_later_wins(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r.project, r.script, r.job_id): list(r.params) for r in q.job_facts(spark, root).collect()}
    assert got
    for r in spark.read.parquet(os.path.join(root, "job_manifests.parquet")).collect():
        key = (r.project, r.script, r.job_id)
        if key not in got:
            continue
        merged = {}
        for task in r.tasks or []:
            for p in task.params or []:
                if p.key is not None:
                    merged[p.key] = p.value
        assert got[key] == [f"{k}={'' if v is None else v}" for k, v in sorted(merged.items())]


def test_spots_for_species_with_and_without_window(spark, root):
    import datetime as dt
    cat = q._cat(spark, root)
    pub = cat.placed_public_rollup.toPandas()
    top = pub.groupby("scientific_name").detection_count.sum().reset_index()
    name = top.sort_values(["detection_count", "scientific_name"], ascending=[False, True]).scientific_name.iloc[0]
    default = q.spots_for_species(spark, root).toPandas()
    explicit = q.spots_for_species(spark, root, name).toPandas()
    assert default.sort_values("rank").values.tolist() == explicit.sort_values("rank").values.tolist()
    rows = pub[pub.scientific_name == name].sort_values(["detection_count", "project", "spot_key"],
                                                        ascending=[False, True, True])
    assert explicit.sort_values("rank").spot_key.tolist() == rows.spot_key.tolist()
    d1, d2 = dt.date(2025, 4, 1), dt.date(2025, 7, 31)
    daily = cat.daily.toPandas()
    sel = daily[(daily.scientific_name == name) & (daily.observation_date >= d1) & (daily.observation_date <= d2)]
    sel = sel.merge(rows[["project", "spot_key"]], on=["project", "spot_key"])
    want = sel.groupby(["project", "spot_key"]).detection_count.sum().to_dict()
    got = q.spots_for_species(spark, root, name, d1, d2).toPandas()
    assert {(r.project, r.spot_key): r.detections for r in got.itertuples()} == want
    with pytest.raises(ValueError):
        questions.check_window(d2, d1)


def test_environment_window_rows(spark, root):
    import datetime as dt
    from chorus.functions.text import spot_key
    from pyspark.sql import functions as F
    got = q.environment_window(spark, root, "2025-04-01", "2025-07-31").toPandas()
    placed = {(r.project, r.spot_key) for r in q._cat(spark, root).placed.collect()}
    w = (spark.read.parquet(os.path.join(root, "weather_daily.parquet"))
         .withColumn("spot_key", spot_key(F.col("spot"))).toPandas())
    w = w[(w.observation_date >= dt.date(2025, 4, 1)) & (w.observation_date <= dt.date(2025, 7, 31))]
    w = w[[(p, s) in placed for p, s in zip(w.project, w.spot_key)]]
    assert set(zip(got.project, got.spot_key, got.observation_date)) == \
        set(zip(w.project, w.spot_key, w.observation_date))
    measures = ["rainfall_mm", "temperature_min_c", "temperature_max_c", "temperature_mean_c", "humidity_mean"]
    for r in got.itertuples():
        cands = w[(w.project == r.project) & (w.spot_key == r.spot_key) & (w.observation_date == r.observation_date)]
        mine = [getattr(r, m) for m in measures]
        assert any(all((a == b) or (a != a and b != b) for a, b in zip(mine, c)) for c in cands[measures].values)


def test_spot_features_parse(spark, root):
    import json
    got = q.export_spot_features(spark, root).collect()
    placed = {(r.project, r.spot_key): r for r in q._cat(spark, root).placed.collect()}
    assert len(got) == len(placed)
    for r in got:
        f = json.loads(r.feature)
        p = placed[(r.project, r.spot_key)]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["geometry"]["coordinates"] == [p.lon, p.lat]
        assert f["properties"]["geo_key"] == p.geo_key and f["properties"]["name"] == p.name


def test_species_search_by_migration_class(spark):
    public = spark.createDataFrame([("A a", "Anna", "LC"), ("B b", "Banda", "LC"), ("C c", "Cana", "LC")],
                                   "scientific_name string, common_name string, category string")
    migration = spark.createDataFrame([("C c", "Migratory"), ("A a", " migratory"), ("B b", "Resident"), ("A a", None)],
                                      "scientific_name string, migration_class string")
    hits = questions.species_search(public, "an", 20, migration, "MIGRATORY").collect()
    assert [(r.position, r.scientific_name) for r in hits] == [(1, "A a"), (2, "C c")]


def test_species_search_wildcards(spark, root):
    everyone = q.public_species(spark, root).toPandas()
    assert q.species_search(spark, root, "", 100).count() == min(100, len(everyone))
    one = q.species_search(spark, root, "_", 100).count()  # '_' matches any single character
    assert one == min(100, len(everyone))
    with pytest.raises(ValueError):
        q.species_search(spark, root, "a", 101)
