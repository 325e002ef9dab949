"""Benchmark search against a plain comparison of every window."""

import hashlib
import re

from ledgerlens.llm import decontamination
from ledgerlens.llm.decontamination import benchmark_contamination, benchmark_hits, remove_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    lengths, out = {len(w) for w in windows}, {}
    for doc_id, text in docs:
        own = words(text)
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(own[i:i + n])]
        out[doc_id] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), 0 < len(hit) and 20 * len(hit) >= len(own))
    return out


LONG = " ".join(f"w{i}" for i in range(40))
ITEMS = [(1, LONG), (2, "short one"), (10, " ".join(f"w{i}" for i in range(20, 34))), (3, None), (4, "..."), (5, "Naïve")]
DOCS = [(1, LONG), (2, None), (3, ""), (4, "a SHORT-one, b"), (5, "x " * 9000 + LONG[30:130] + " y" * 700), (6, "w20 " + LONG), (7, "naïve naïve"), (8, " ".join(f"w{i}" for i in range(12))), (9, "nothing here at all")]


def found(df):
    return {r.row.doc_id: (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest(), r.contaminated) for r in df.collect()}


def test_matches_plain_search(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, "x", 1) for r in DOCS], "doc_id long, text string, items string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert found(benchmark_hits(docs, items)) == expected(DOCS, ITEMS)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 60)
    assert found(benchmark_hits(docs, items)) == expected(DOCS, ITEMS)
    clean = remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, v in expected(DOCS, ITEMS).items() if not v[-1]}
    assert benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_documents_table(spark, data_root):
    for name in ("odd", "sf0.01"):
        docs, items = (spark.read.parquet(f"{data_root}/{name}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
        got = {r.doc_id: tuple(r)[1:] for r in benchmark_contamination(spark, f"{data_root}/{name}").collect()}
        assert got == expected(docs, items)
        assert any(r[-1] for r in got.values())
