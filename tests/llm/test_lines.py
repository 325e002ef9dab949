"""Line removal against a plain loop over all rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm.lines import CuckooFilter, LineIndex, repeated_lines

SPACES = " \t\n\x0b\x0c\r"
SHARED = "A line that Many documents share, wörd for wörd"


def fold(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows, min_documents=5):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(fold(line)) >= 40:
                holders[fold(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[fold(x)]) < min_documents or max(holders[fold(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def rows():
    shared = SHARED
    made = [(i, f"own {i}\n {shared.upper() if i % 2 else shared}\t\nlast {i}") for i in range(7)]
    edge = "é" * 39
    return made + [(10, None), (11, ""), (12, "\n\n"), (13, f"{shared}\n{shared}"), (14, shared + "\n"), (15, "x " * 50_000)] + [(20 + i, edge) for i in range(6)] + [(30 + i, edge + "é") for i in range(6)] + [(40 + i, "four documents hold this one, which is too few") for i in range(4)]


def cleaned(index, docs):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in index.clean(docs, counts=True).collect()}


def test_matches_plain_loop(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string").repartition(3)
    assert cleaned(LineIndex(spark).add(docs).publish(), docs) == expected(rows())


def test_removing_documents_restores_earlier_result(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    more = spark.createDataFrame([(100, SHARED), (101, "four documents hold this one, which is too few")], "doc_id long, text string")
    index = LineIndex(spark).add(docs).publish()
    before = cleaned(index, docs)
    during = cleaned(index.add(more).publish(), docs)
    assert during != before
    assert during == {k: v for k, v in expected(rows() + [tuple(r) for r in more.collect()]).items() if k < 100}
    assert cleaned(index.remove(more).publish(), docs) == before


def test_keeps_columns_and_takes_odd_rows(spark):
    line = "this line stands in every one of the documents here"
    docs = spark.createDataFrame([(i if i else None, f"{line}\nown", "a", 3, "x") for i in range(6)] + [(5, f"{line}\nown", "a", 3, "x")], "doc_id long, text string, key string, n_chars int, keeper string")
    out = LineIndex(spark).add(docs).publish().clean(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in out.collect()) == [(i, "own", 3) for i in range(5)] + [(5, f"{line}\nown", 55)] * 2
    assert LineIndex(spark).add(docs.limit(0)).publish().clean(docs.limit(0)).count() == 0


def test_filter_never_denies_what_it_holds():
    keys = np.random.default_rng(1).integers(1, 1 << 63, 50_000).astype(np.uint64)
    table = CuckooFilter.of(keys)
    assert table.contains(keys).all()
    table.remove(keys[:25_000])
    assert table.contains(keys[25_000:]).all()
    assert table.contains(keys[:25_000]).mean() < 0.01


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_query_matches_plain_loop(spark, data_root, name):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in repeated_lines(spark, f"{data_root}/{name}").collect()}
    assert got == {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (n, d, t) in expected(docs).items()}
