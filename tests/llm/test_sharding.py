from pyspark.sql import functions as F

from chorus.llm.sharding import shard


def test_only_oversized_buckets_split(make_docs, spark):
    docs = make_docs([(i, "x" * (i % 50)) for i in range(1000)] + [(2000, None)])
    got = shard(docs, 2000).toPandas()
    assert sorted(got.doc_id) == sorted([*range(1000), 2000])
    sums = got.groupby("shard").bytes.sum()
    assert sums.max() <= 2000 and dict(sums) == got.groupby("shard").shard_bytes.first().to_dict()
    bits = {r.doc_id: r.b for r in docs.select("doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0").alias("b")).collect()}
    size = dict(zip(got.doc_id, got.bytes))
    for doc, prefix in zip(got.doc_id, got["shard"]):
        assert bits[doc].startswith(prefix)
    for prefix in sums.index:  # its parent did not fit
        assert sum(size[d] for d in size if bits[d].startswith(prefix[:-1])) > 2000


def test_rows_with_one_key_split_too(make_docs):
    got = shard(make_docs([(1, "x" * 10)] * 300 + [(None, "y")] * 5 + [(2, "z" * 5000)]), 400).toPandas()
    assert len(got) == 306
    sums = got.groupby("shard").bytes.sum()
    assert sorted(sums)[-1] == 5000 and sorted(sums)[-2] <= 400


def test_shards_hold_the_texts_of_rows_with_one_key(make_docs):
    docs = make_docs([(1, f"text {i:04}") for i in range(300)] + [(None, f"none {i:04}") for i in range(100)] + [(2, None)])
    got = shard(docs, 400)
    assert got.select(*docs.columns).exceptAll(docs).isEmpty() and got.count() == docs.count()
    for _, rows in got.toPandas().groupby("shard"):
        assert rows.text.str.len().sum() == rows.shard_bytes.iloc[0] <= 400


def test_small_tables(make_docs):
    docs = make_docs([(1, "ab"), (2, "c")])
    got = shard(docs, 100)
    assert got.columns == [*docs.columns, "bytes", "shard", "depth", "shard_bytes"]
    assert {tuple(r) for r in got.drop("text", "lang", "source", "n_chars").collect()} == {(1, 2, "", 0, 3), (2, 1, "", 0, 3)}
    assert shard(docs.limit(0), 100).count() == 0
