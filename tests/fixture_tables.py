"""A small hand-countable monitoring store built in memory for the tests.

All names, spots and files are made up for the tests. Project 'demo' has two
spots: 'Site A' (spelled three ways) and 'Site B'. Odd lines are included on
purpose: a re-appended copy, a sensitive species, an impossible date, a missing
species, a 'nan' spot, a NaN confidence and an out-of-range hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chorus.sources.tables import SCHEMAS, RawTables

T0 = dt.datetime(2025, 4, 12, 8, 0, 0)
A1 = "SITEA_20250410_060000.wav"
A2 = "SITEA_20250411_170000.wav"
B1 = "SITEB_20250410_050000.wav"
NAN = float("nan")

# (line_no, scientific, common, confidence, filename, spot, date, hour, start, min_conf, iucn)
LINES = [
    (1, "Pavo cristatus", "Indian Peafowl", 0.9, A1, "Site A", "2025-04-10", 6, 0.0, 0.25, None),
    (2, "Pavo cristatus", "Indian Peafowl", 0.8, A1, "SITEA", "2025-04-10", 6, 3.0, 0.25, None),
    (3, "Pavo cristatus", "Indian peafowl", 0.7, A2, "Site A", "2025-04-11", 17, 0.0, 0.25, None),
    (4, "Orthotomus sutorius", "Common Tailorbird", 0.6, "/data/" + A2, " site a ", "2025-04-11", 17, 6.0,
     0.25, None),
    (5, "Pavo cristatus", "Indian Peafowl", 0.9, A1, "Site A", "2025-04-10", 6, 0.0, 0.25, None),  # copy of 1
    (6, "Gyps indicus", "Indian Vulture", 0.95, A1, "Site A", "2025-04-10", 6, 9.0, 0.25, None),  # EN
    (7, "Pavo cristatus", "Indian Peafowl", 0.5, A1, "Site A", "2025-02-30", 6, 12.0, 0.25, None),
    (8, None, "Unknown bird", 0.5, A1, "Site A", "2025-04-10", 6, 15.0, 0.25, None),
    (9, "Pavo cristatus", "Indian Peafowl", 0.5, A1, "nan", "2025-04-10", 6, 18.0, 0.25, None),
    (10, "Phylloscopus humei", "Hume's Warbler", 0.5, B1, "Site B", "2025-04-10", 5, 0.0, 0.40, " lc"),
    (11, "Phylloscopus humei", "Hume's Warbler", 0.6, B1, "Site B", "2025-04-10", 24, 3.0, 0.25, None),
    (12, "Pavo cristatus", "Indian Peafowl", NAN, A1, "Site A", "2025-04-10", 6, 21.0, 0.25, None),
]


def detection_rows(lines=LINES, project="demo", offset_minutes=0, line_offset=0):
    out = []
    for (n, sci, common, conf, fname, spot, date, hour, start, floor, iucn) in lines:
        out.append((project, f"projects/{project}/birdnet/job-1/work/aggregate.csv", n + line_offset,
                    T0 + dt.timedelta(minutes=n + offset_minutes), sci, common, conf, fname, None, spot, date,
                    hour, start, None if start is None else start + 3.0, None, floor, iucn, None))
    return out


def build(spark: SparkSession, detections=None, extra: dict[str, list] | None = None) -> RawTables:
    rows = {
        "detections": detections if detections is not None else detection_rows(),
        "project_meta": [("demo", '{"visibility": "Public ", "is_public": true}', T0),
                         ("hidden-one", '{"visibility": "private"}', T0),
                         ("no-meta", None, T0),
                         ("broken", '{"visibility": "public"', T0),
                         (".trash", '{"visibility": "public"}', T0)],
        "category_cache": [("demo", "pavo cristatus ", " lc"), ("demo", "Orthotomus sutorius", "NT"),
                           ("demo", "Gyps indicus", "EN"), ("demo", "Phylloscopus humei", "LC")],
        "geo_points": [("demo", "job-1", 0, "Site A", 28.541, 77.1695), ("demo", "job-1", 1, "SITE B", 28.5388, 77.1902)],
        "job_manifests": [("demo", "birdnet", "job-1", T0, "2025-04-12T08:00:00Z", ["Site A", "site b"], None, None,
                           [], [], [], [])],
    }
    rows.update(extra or {})
    frames: dict[str, DataFrame] = {}
    for name, schema in SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return RawTables(spark, "", frames)
