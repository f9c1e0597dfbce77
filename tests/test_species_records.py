"""Species pages, spot and species records and weather correlations, on hand-counted rows."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.operators import questions, weather
from chorus.sources.tables import SCHEMAS

KEY = "project string, spot_key string, scientific_name string"


@pytest.fixture(scope="module")
def placed(spark):
    return spark.createDataFrame([("p", "a", "A"), ("p", "b", "B")], "project string, spot_key string, name string")


def test_showcase_filters(spark, placed):
    public = spark.createDataFrame([("X x", "Red Wren", "LC"), ("Y y", "Blue Tit", "LC"), ("Z z", None, "LC")],
                                   "scientific_name string, common_name string, category string")
    rollup = spark.createDataFrame([("p", "a", "X x", 3), ("p", "b", "X x", 4), ("p", "a", "Y y", 1)], f"{KEY}, detection_count long")
    migration = spark.createDataFrame([("p", "a", "X x", "Resident"), ("p", "b", "X x", "MIGRATORY"), ("p", "a", "Y y", None),
                                       ("p", "elsewhere", "Y y", "Migratory")], f"{KEY}, migration_class string")
    best = spark.createDataFrame([("X x", "p", "b", 0.9, "x.mp3", 1.0, 4.0)],
                                 "scientific_name string, project string, spot_key string, confidence double, "
                                 "snippet_file string, snippet_start double, snippet_end double")

    def shown(*conditions):
        got = questions.species_showcase(public, rollup, placed, migration, best, *conditions)
        return {r.scientific_name: (r.migration_classes, r.spot_count, r.detections, r.best_snippet_file) for r in got.collect()}

    wren = (["migratory", "resident"], 2, 7, "x.mp3")
    assert shown() == {"X x": wren, "Y y": ([], 1, 1, None), "Z z": ([], 0, 0, None)}
    assert shown(" wREN ", " ") == shown(None, " migratory ") == {"X x": wren}
    assert shown("tit", "migratory") == {}


def test_window_must_be_in_order():
    with pytest.raises(ValueError):
        questions.species_at_spot(*[None] * 7, start="2025-04-02", end="2025-04-01")


def test_weather_correlation(spark, placed):
    day = lambda d: dt.date(2025, 4, d)
    daily = spark.createDataFrame([("p", "a", "X", day(1), 1), ("p", "a", "X", day(2), 2), ("p", "a", "X", day(4), 9),
                                   ("p", "a", "Y", day(3), 5), ("p", "b", "X", day(1), 5)],
                                  f"{KEY}, observation_date date, detection_count long")
    nan = float("nan")

    def record(spot, d, rain, mean, humidity=1.0):
        row = {"project": "p", "spot": spot, "observation_date": day(d), "rainfall_mm": rain, "temperature_mean_c": mean,
               "humidity_mean": humidity, "sunrise_at": dt.datetime(2025, 4, d, 6, 10 - d, 0)}
        return tuple(row.get(f.name) for f in SCHEMAS["weather_daily"])

    # Day 4 has no record. Day 3 has two, one of them twice; their mean rainfall is 0.
    records = [record("A ", 1, 10.0, nan), record("a", 2, 20.0, 5.0), *[record("a", 3, -1.0, None)] * 2, record("A", 3, 1.0, 7.0)]
    got = weather.weather_correlations(daily.select("project", "spot_key", "scientific_name").distinct(), placed, daily,
                                       spark.createDataFrame(records, SCHEMAS["weather_daily"]))
    rows = {(r.spot_key, r.scientific_name): tuple(r)[3:] for r in got.collect()}
    # X was heard 1, 2 and 0 times on the three days, Y 0, 0 and 5 times.
    assert rows == {("a", "X"): (3, 1.0, None, None, 0.5), ("a", "Y"): (3, -0.866, None, None, -0.866),
                    ("b", "X"): (0, None, None, None, None)}
