"""Memory cards of recorders. Files and headers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chorus.operators import audio, cards
from chorus.sources import wav
from chorus.sources.heads import read_heads
from chorus.sources.tables import SCHEMAS, read_table

START = dt.datetime(2025, 3, 1, 23, 59, 50)


def chunk(name, content, size=None):
    return name + struct.pack("<I", len(content) if size is None else size) + content + b"\0" * (len(content) % 2)


def riff(*parts):
    return b"RIFF\0\0\0\0WAVE" + b"".join(parts)


def fmt(rate=48000, align=2):
    return chunk(b"fmt ", struct.pack("<HHIIHH", 1, 1, rate, rate * align, align, 16))


def notes(text):
    return chunk(b"guan", text.encode())


def table(spark, rows):
    """(path, spot, head, seconds after START), all on one card."""
    return spark.createDataFrame([("card", p, "demo", s, 100, START + dt.timedelta(seconds=at), h) for p, s, h, at in rows],
                                 SCHEMAS["card_files"]).repartition(3)


def test_facts_from_headers(spark):
    data = chunk(b"data", b"", 480_000)
    heads = {
        "a.wav": (riff(fmt(), notes("Make: X\nLoc Position: 1.5 2.5\n"), data), (5.0, 48000, 1.5, 2.5)),
        "b.WAV": (riff(chunk(b"odd ", b"xyz"), fmt(24000, 4), data), (5.0, 24000, None, None)),
        "c.mp3": (riff(fmt(), notes(" Loc Position :  -1.5   3 \r\n"), data), (None, None, -1.5, 3.0)),
        "d.wav": (riff(fmt(), notes("Loc Position: 1 1\nLoc Position: 0 0")), (None, None, None, None)),
        "e.wav": (riff(fmt(0, 0), notes("Loc Position: 91 0"), data), (None, 0, None, None)),
        "f.wav": (riff(fmt())[:30], (None,) * 4), "g.wav": (b"", (None,) * 4), "h.wav": (None, (None,) * 4),
        "i.wav": (b"OggS" * 9, (None,) * 4), "j.wav": (riff(notes("Loc Position: 1,5 2"), data), (None,) * 4),
        "k.wav": (riff(fmt(), chunk(b"guan", b"Loc Position: 1 2\n\xff"), data + fmt(8000)), (5.0, 48000, 1.0, 2.0)),
    }
    got = cards.read_recorder_cards(table(spark, [(p, "Spot 1", h, 0) for p, (h, _) in heads.items()])).collect()
    assert {r.path: (r.duration_s, r.sample_rate, r.lat, r.lon) for r in got} == {p: want for p, (_, want) in heads.items()}
    assert {(r.spot_key, r.spot_lat, r.spot_lon, r.conflicting) for r in got} == {("spot1", -1.5, 3.0, True)}


def test_most_common_fix_and_spots_without_one(spark):
    at = lambda spot, text: ("x.wav", spot, riff(notes(f"Loc Position: {text}")), 0)
    rows = cards.read_recorder_cards(table(spark, [at("A", "1 1"), at("a ", "2 2"), at("A", "2 2"), at("B", "5 5"), at("C", "none")]))
    assert {(r.spot_key, r.spot_lat, r.conflicting) for r in rows.collect()} == {("a", 2.0, True), ("b", 5.0, False), ("c", None, False)}
    assert [tuple(r) for r in cards.spots_without_fix(rows).collect()] == [("demo", "c", 1)]


def test_heads_read_from_files(spark, tmp_path):
    (tmp_path / "a b+%20").mkdir()
    (tmp_path / "a b+%20" / "long.wav").write_bytes(riff(fmt(), chunk(b"data", bytes(960_000))))
    (tmp_path / "broken.wav").write_bytes(b"RIFF")
    got = {r.file.split("/")[-1]: r for r in wav.with_facts(read_heads(spark, str(tmp_path), 100)).collect()}
    assert (got["long.wav"].sample_rate, got["long.wav"].data_bytes, got["long.wav"].length) == (48000, 960_000, 960_044)
    assert got["broken.wav"].sample_rate is None


def slow_names(rows):
    """Names one file after another."""
    audible = [r for r in sorted(rows, key=lambda r: (r.card, r.path)) if r.length > 0 and re.search(cards.AUDIO.replace(r"\z", r"\Z"), r.path)]
    keeps = lambda r: re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*_[0-9]{8}_[0-9]{6}[.][A-Za-z0-9]+", r.path.split("/")[-1])
    taken = {(r.project, r.path.split("/")[-1]) for r in audible if keeps(r)}
    for r in audible:
        name = r.path.split("/")[-1]
        if not keeps(r):
            time = r.modification_time
            while True:
                name = f"{''.join(r.spot.split())}_{time:%Y%m%d_%H%M%S}.{r.path.split('.')[-1].lower()}"
                if (r.project, name) not in taken:
                    break
                time += dt.timedelta(seconds=1)
            taken.add((r.project, name))
        yield r.card, r.path, r.project, name, not keeps(r)


@pytest.mark.parametrize("seed", range(3))
def test_names_equal_those_given_one_by_one(spark, seed):
    rng = random.Random(seed)
    rows = [(f"D{rng.randrange(9)}/R{i}.{rng.choice(['WAV', 'wav', 'mp3', 'txt'])}", rng.choice(["A 1", "A1", "b"]), None, rng.randrange(25)) for i in range(60)]
    rows += [(f"A1_20250301_2359{s}.wav", "other", None, 0) for s in (52, 53, 59)] * 2 + [("A1_20250302_000001.wav", "A1", None, 0), ("A1_99999999_999999.wav", "A1", None, 0)]
    rows = [(f"{i % 3}/{p}", *rest) for i, (p, *rest) in enumerate(rows)]
    files = table(spark, rows)
    assert sorted(map(tuple, cards.name_card_recordings(files).collect())) == sorted(slow_names(files.collect()))


def test_names_of_whole_cards(spark, sf001):
    files = read_table(spark, sf001, "card_files")
    assert sorted(map(tuple, cards.name_card_recordings(files).collect())) == sorted(slow_names(files.collect()))


def test_outages_and_recording_days_cover_all_days(spark, sf001):
    files = read_table(spark, sf001, "audio_files")
    public = files.select("project").distinct()
    until = dt.date(2026, 7, 1)
    named = audio.parse_recording_name(files)
    days = {}
    for r in files.join(named, ["project", "spot_dir", "filename"]).collect():
        if r.length > 0 and r.recorded_date and r.recorded_date < until and re.search(r"(?i)\.(wav|mp3|flac|ogg|m4a)\Z", r.filename):
            days.setdefault((r.project, "".join(r.spot_dir.split()).casefold()), set()).add(r.recorded_date)
    got = cards.recorder_outages(files, named, public, F.lit(until)).collect()
    quiet = Counter()
    for r in got:
        assert (r.last_day - r.first_day).days + 1 == r.days and r.ongoing == (r.last_day == until - dt.timedelta(1))
        quiet[r.project, r.spot_key] += r.days
        assert not any(r.first_day <= d <= r.last_day for d in days[r.project, r.spot_key])
    assert {k: len(d) + quiet[k] for k, d in days.items()} == {k: (until - min(d)).days for k, d in days.items()}
