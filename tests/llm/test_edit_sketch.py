"""Fingerprints: exact edited texts, and likeness that follows the number of edits."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm.edit_sketch import compare_edited, document_fingerprints, fingerprints, likeness, similar_groups


def edited(rows):
    order = sorted(rows, key=lambda r: -r[0])
    out = {}
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        out[doc_id] = (len(text), text[:len(text) - half] + (after or "")[:half])
    return out


def test_likeness_follows_edits():
    chance, near = random.Random(2), {}
    for edits in (0, 2, 10, 60):
        found = []
        for _ in range(30):
            text = chance.choices("etaoinshrdlu é", k=1000)
            other = list(text)
            for _ in range(edits):
                at = chance.randrange(len(other))
                other[at:at + chance.choice((0, 1))] = chance.choice(("", "x"))
            found.append(likeness(*fingerprints(["".join(text), "".join(other)])))
        near[edits] = np.mean(found)
    assert near[0] == 1 > near[2] > near[10] > near[60] > 0.1
    assert near[2] > 0.9
    assert fingerprints(["a", "", "longer text " * 50, "a"]) == [fingerprints([t])[0] for t in ("a", "", "longer text " * 50, "a")]


@pytest.mark.parametrize("parts", ["1", "5"])
def test_edited_texts(spark, parts):
    rows = [(i * i, f"text {i} " * (i % 9)) for i in range(60)] + [(-5, None), (7, "é𝒳" * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = compare_edited(docs).collect()
        assert {r.doc_id: (r.n_chars, r.edited_text) for r in got} == edited(rows)
        assert len(got) == len(rows)
        assert compare_edited(docs.limit(0)).count() == 0
        assert compare_edited(docs.limit(1)).count() == 1
        odd = spark.createDataFrame([(None, "b"), (None, None), (3, "aa"), (3, "aa"), (3, "cc")], "doc_id long, text string")
        assert sorted(r.edited_text for r in compare_edited(odd).collect()) == ["", "aa", "ac", "b", "c"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_similar_groups(spark):
    chance = random.Random(8)
    bases = ["".join(chance.choices("etaoinshrdlu ", k=800)) for _ in range(6)]
    rows = [(i, bases[i % 6][:400 + i] + bases[i % 6][402 + i:]) for i in range(60)] + [(60, bases[0]), (None, bases[0])]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group for r in groups} == {i: i % 6 for i in range(61)}


def test_near_copies_behind_a_shared_opening(spark):
    chance = random.Random(3)
    opening = "".join(chance.choices("etaoinshrdlu ", k=800))
    texts = [opening + "".join(chance.choices("etao", (8, 4, 2, 1), k=200)) for _ in range(2000)]
    copies = ["".join("#" if at in (825, 875, 925, 975) else c for at, c in enumerate(t)) for t in texts[-50:]]
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    groups = {r.doc_id: r.group for r in similar_groups(docs, 0.95).collect()}
    linked = sum(groups[i] == groups[i + 50] for i in range(1950, 2000))
    assert (linked, len(set(groups.values()))) == (50, 2000)


def test_equal_fingerprints_of_unlike_texts(spark):
    # The fingerprint puts "e" and its stand-in into one class of characters.
    other = next(c for c in map(chr, range(0x100, 0x200)) if fingerprints([c * 99]) == fingerprints(["e" * 99]))
    text = "".join(random.Random(4).choices("eeeetaoin", k=600))
    assert len(set(fingerprints([text, text.replace("e", other)]))) == 1
    rows = [(1, text), (2, text.replace("e", other)), (3, text), (4, text[:300] + text[301:])]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group for r in groups} == {1: 1, 2: 2, 3: 1, 4: 1}


def test_documents_table(spark, data_root):
    for name in ("odd", "sf0.01"):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
        got = document_fingerprints(spark, f"{data_root}/{name}").collect()
        assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == {k: (n, hashlib.sha256(t.encode()).hexdigest()) for k, (n, t) in edited(rows).items()}
        assert np.mean([r.near_edited for r in got]) > np.mean([r.near_next for r in got]) + 0.2
