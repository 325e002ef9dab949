"""Runs against a direct search over all starts and periods, and the collapsed text."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.periodic_runs import SquareCatchers, collapse_runs, summarize_runs


def plain_runs(words, min_words=12):
    """Every maximal stretch of each period, the smallest period of a stretch only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def caught(words, cuts, min_words=12):
    catchers, words = SquareCatchers(), np.array(words, np.uint64)
    for part in np.split(words, sorted(cuts)):
        catchers.append(part)
    return [tuple(r) for r in catchers.runs(min_words).tolist()]


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 4).flatmap(lambda top: st.lists(st.integers(1, top), max_size=90)), st.lists(st.integers(0, 90), max_size=4), st.sampled_from([2, 5, 12]))
def test_random_words(words, cuts, min_words):
    assert caught(words, [min(c, len(words)) for c in cuts], min_words) == plain_runs(words, min_words)


def test_word_by_word_equals_all_at_once():
    chance = random.Random(5)
    words = [chance.randrange(30) for _ in range(40)] * 3 + [1, 2] * 20 + [chance.randrange(30) for _ in range(60)]
    assert caught(words, range(1, len(words))) == caught(words, []) == plain_runs(words)


def plain_collapse(words):
    dropped = {k for s, n, p in plain_runs(words) for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows(spark):
    """NULL, empty, very long, repeated and periodic texts; other white space; clashing names."""
    chance = random.Random(3)
    passage = " ".join(chance.choice(["red", "Red", "blé", "x"]) for _ in range(700))
    texts = [None, "", " \n\t ", "a " * 400_000, "  " * 13, passage + "\x0b" + passage + "  " + passage, "no no no", " x\ty " * 6, " x\ty " * 6, passage]
    docs = spark.createDataFrame([(k if k else None, t, "runs", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    rows = {r.doc_id: r for r in collapse_runs(docs.coalesce(1)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        row, words = rows[k or None], [w.decode() for w in (text or "").encode().split()]
        assert row.n_words == len(words)
        expected = [(0, 400_000, 1)] if k == 3 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == ("a" if k == 3 else plain_collapse(words))
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary(spark):
    text = "a b " * 7 + "c " + "d e f " * 5 + "g " + "h " * 14
    row, short = summarize_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 15, 15, 3, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"0,14,2\n15,15,3\n31,14,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h").hexdigest()
    assert (short.n_runs, short.start, short.length, short.period, short.exponent_milli) == (0, None, None, None, None)
    assert short.runs_sha256 == hashlib.sha256(b"").hexdigest()
