import random
import zlib

import numpy as np
import pytest
from llm_texts import ODD_TEXTS
from tokenizers import Tokenizer

from chorus.llm import encoding, packing, token_files


def whole(tokenizer, text):
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, 1]


def test_word_by_word_ids_equal_whole_texts(tokenizer, spark, sf001):
    reference, encoder = Tokenizer.from_file(tokenizer), encoding.load(tokenizer)
    assert encoder.by_word
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in [t or "" for t in ODD_TEXTS + texts]:
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_encode_whole_texts(tokenizer):
    other = tokenizer.replace("word_bpe_49k", "byte_bpe_50k")
    assert not encoding.load(other).by_word
    text = "two  spaces and\n\nlines"
    assert np.frombuffer(encoding.load(other).ids(text.encode()), "<u4").tolist() == Tokenizer.from_file(other).encode(text).ids


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, stop in ((0, 1001), (3, 4), (13, 700), (1000, 1001), (5, 5)):
        assert token_files.unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()


def test_token_table_round_trip(make_docs, tokenizer, spark, tmp_path, monkeypatch):
    rows = [(7 * i % 101, text) for i, text in enumerate(ODD_TEXTS * 2)]
    path = str(tmp_path / "tokens")
    token_files.write_tokens(make_docs(rows, 4), path, tokenizer, 1)
    at = 0
    expected = []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = whole(tokenizer, text)
        expected.append((doc, at, ids))
        at += len(ids)
    read = lambda df: sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in df.collect())
    assert read(token_files.read_tokens(spark, path)) == expected
    middle = token_files.read_tokens(spark, path, first=20, last=50)
    assert read(middle) == [e for e in expected if 20 <= e[0] <= 50]
    token_files.write_tokens(make_docs(rows).limit(0), str(tmp_path / "none"), tokenizer, 1)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_piece(make_docs, tokenizer):
    docs = make_docs([(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "twice"), (3, "twice"), (None, "no id")])
    encoded = encoding.encode(docs.select("doc_id", "text"), tokenizer, 1)
    placed = packing.pack(packing.cut(encoded, 512), 512).toPandas()
    check(placed, 512)
    for doc, text in enumerate(ODD_TEXTS):
        if doc != 3:
            own = placed[placed.doc_id == doc].sort_values("piece")
            assert own.start.tolist() == [512 * p for p in range(len(own))]
            assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == whole(tokenizer, text)
    assert packing.pack(packing.cut(encoded, 512).limit(0), 512).count() == 0


def check(placed, capacity):
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        ends = own.length.cumsum()
        assert own.offset.tolist() == [0, *ends[:-1]] and ends.max() <= capacity


def test_packing_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    rng = random.Random(5)
    lengths = [min(1000, int(rng.expovariate(1 / 150)) + 1) for _ in range(1500)]
    placed = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long"), 1000).toPandas()
    assert sorted(placed.id) == list(range(1500))
    check(placed, 1000)
    assert placed.sequence_id.nunique() <= -(-sum(lengths) // 1000) + 1


def test_groups_of_full_pieces_keep_their_own_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 16)
    placed = packing.pack(spark.range(320).selectExpr("id", "10L as length"), 10).toPandas()
    assert placed.sequence_id.nunique() == 320 and not placed.offset.any()


def test_local_search_empties_bins():
    # Best fit puts 6+4 and 5+5 apart only when the exchange is made: fills 6+3, 5+4, 3 become two full bins.
    lengths = np.array([6, 5, 4, 3, 2])
    better = packing.improve(lengths, np.array([0, 1, 1, 0, 2]), 10)
    assert better.max() == 1 and np.bincount(better, lengths).max() <= 10
    rng = np.random.default_rng(6)
    for _ in range(30):
        lengths = np.sort(rng.integers(1, 60, 80))[::-1]
        bins = packing.improve(lengths, np.arange(80), 100)
        assert np.bincount(bins, lengths).max() <= 100 and bins.max() + 1 <= -(-lengths.sum() // 100) + 2


def test_checksums_are_those_of_the_ids(make_docs, tokenizer):
    from pyspark.sql import functions as F
    row = encoding.encode(make_docs([(1, "Some words, here.")]), tokenizer, 1).select(F.crc32("ids").alias("c")).first()
    assert row.c == zlib.crc32(np.array(whole(tokenizer, "Some words, here."), "<u4").tobytes())
