"""Shards: what moves when their number or weights change, and gapless slots."""

import zlib
from collections import Counter

import pytest

from ledgerlens.llm.sharding import rendezvous_shard, shard_documents, sharded_documents


def placed(spark, weights, n=20000):
    return {r.id: r.shard for r in spark.range(n).select("id", rendezvous_shard("id", weights).alias("shard")).collect()}


def test_only_records_of_the_changed_shard_move(spark):
    seven, eight, without = placed(spark, [1.0] * 7), placed(spark, [1.0] * 8), placed(spark, [1.0, 1.0, 0.0] + [1.0] * 5)
    moved = [k for k in seven if seven[k] != eight[k]]
    assert {eight[k] for k in moved} == {7}
    assert abs(len(moved) / len(seven) - 1 / 8) < 0.01
    assert {eight[k] for k in eight if eight[k] != without[k]} == {2}


def test_shares_follow_weights(spark):
    counts = Counter(placed(spark, [1.0, 2.0, 5.0]).values())
    assert all(abs(counts[shard] / 20000 - share) < 0.015 for shard, share in enumerate((1 / 8, 2 / 8, 5 / 8)))
    heavier = placed(spark, [1.0, 2.0, 8.0])
    assert {heavier[k] for k, old in placed(spark, [1.0, 2.0, 5.0]).items() if heavier[k] != old} == {2}
    assert set(placed(spark, [0.0, 3.0], 50).values()) == {1}
    for wrong in ([], [0.0], [1.0, -1.0]):
        with pytest.raises(ValueError):
            rendezvous_shard("id", wrong)


def check(rows, texts):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in texts)
    by_shard = {}
    for r in rows:
        assert r.grown_shard in (r.shard, 8)
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})


def test_odd_rows(spark):
    """NULLs, a long text, repeated rows and columns whose names clash with those of the result."""
    texts = [(1, None), (2, ""), (3, "é" * 300000), (None, "a"), (None, None)] + [(4, "same")] * 500 + [(k, "copy") for k in range(10, 300)]
    docs = spark.createDataFrame([(k, t, "x", "y", 0) for k, t in texts], "doc_id long, text string, shard string, row string, at int")
    check(shard_documents(docs.repartition(5)).collect(), texts)
    assert shard_documents(docs.limit(0)).count() == 0


def test_documents_table(spark, data_root):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    rows = sharded_documents(spark, f"{data_root}/sf0.01").collect()
    check(rows, texts)
    assert {r.shard for r in rows} == set(range(8))
