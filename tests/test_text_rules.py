"""Spot keys, labels, file names, the safe-name rule and location keys."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chorus.functions.text import clean_name, is_safe_project_name, safe_project, spot_key, strip_ws
from chorus.operators.places import geo_key
from chorus.operators.recordings import audio_id

ODD = ["Site A", "SITEA", " site a ", "Straße 1", "ΣΊΣΥΦΟΣ", "ﬁeld north", "Ꭰꭰ", "İstanbul",
       "\t\n", "", "ǅungla", "a\x1cb", "　x "]


def test_spot_key_matches_python_casefold(spark):
    df = spark.createDataFrame([(v,) for v in ODD] + [(None,)], "s string")
    got = [tuple(r) for r in df.select("s", spot_key(F.col("s")), strip_ws(F.col("s"))).collect()]
    for s, key, label in got:
        if s is None:
            assert key is None and label is None
        else:
            assert key == "".join(s.split()).casefold()
            assert label == s.strip()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_spot_key_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for s, key in df.select("s", spot_key(F.col("s"))).collect():
        assert key == "".join(s.split()).casefold()


def test_clean_name(spark):
    rows = [("  /a/b/X.wav ",), ("X.wav",), ("dir/",), ("   ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "f string").select(clean_name(F.col("f"))).collect()]
    assert got == ["X.wav", "X.wav", None, None]


@pytest.mark.parametrize("name,ok", [("demo", True), ("a.b-c_d", True), (".hidden", False), ("-x", False),
                                     ("a..b", False), ("x" * 64, True), ("x" * 65, False), ("tmp project", False),
                                     ("café", False), ("abc\n", False), ("", False)])
def test_safe_names(spark, name, ok):
    assert is_safe_project_name(name) == ok
    (got,) = spark.createDataFrame([(name,)], "p string").select(safe_project(F.col("p"))).first()
    assert got == ok


def test_geo_key_formats_like_printf(spark):
    vals = [(28.541, 77.1695), (-0.000004, 179.999995), (12.345675, -45.0), (0.125, 1e-6), (-33.8688, 151.2093)]
    got = [r[0] for r in spark.createDataFrame(vals, "lat double, lon double")
           .select(geo_key(F.col("lat"), F.col("lon"))).collect()]
    assert got == [f"{a:.5f}:{b:.5f}" for a, b in vals]


def test_audio_id_hash(spark):
    df = spark.createDataFrame([(None, " demo ", "sitea", "A.wav"), (" given ", "demo", "sitea", "A.wav")],
                               "a string, p string, s string, f string")
    got = [r[0] for r in df.select(audio_id(F.col("a"), F.col("p"), F.col("s"), F.col("f"))).collect()]
    digest = hashlib.sha256("demo\0sitea\0A.wav".encode()).hexdigest()[:24]
    assert got == ["aud_" + digest, "given"]
