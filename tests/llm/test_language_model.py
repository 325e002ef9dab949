"""The model against one counted and smoothed with plain dictionaries."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import language_model
from ledgerlens.llm.language_model import LanguageModel, document_perplexity


def tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def discount(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    found = [k + 1 - (k + 2) * share * n[k + 1] / n[k] if n[k] and n[k + 1] else 0 for k in range(3)]
    return [min(x, k + 1) if x > 0 else (0.5, 1.0, 1.5)[k] for k, x in enumerate(found)]


def plain_model(texts):
    count, pairs = Counter(), Counter()
    for text in texts:
        own = tokens(text)
        count.update(own)
        pairs.update(zip(["<", *own], own, strict=False))
    continued, context = Counter(b for _, b in pairs), defaultdict(Counter)
    for (a, b), c in pairs.items():
        context[a][b] = c
    high, low = discount(pairs.values()), discount(continued.values())
    spare = sum(low[min(c, 3) - 1] for c in continued.values()) / len(pairs) / (len(count) + 1)

    n, v = sum(count.values()), len(count)
    follow = {word: (sum(after.values()), sum(high[min(x, 3) - 1] for x in after.values())) for word, after in context.items()}

    def score(text):
        total, base, before = 0.0, 0.0, "<"
        for token in tokens(text):
            c = continued[token]
            p = (c - low[min(c, 3) - 1]) / len(pairs) + spare if c else spare
            if before in follow:
                (size, left), c = follow[before], pairs[before, token]
                p = ((c - high[min(c, 3) - 1] if c else 0) + left * p) / size
            total += math.log10(p)
            base += math.log10((count[token] + 0.1) / (n + 0.1 * (v + 1)))
            before = token
        return len(tokens(text)), sum(t in count for t in tokens(text)), n, pytest.approx(base, rel=1e-6), pytest.approx(total, rel=1e-4)
    return score


def result(df):
    return {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in df.collect()}


def test_matches_plain_model(spark, monkeypatch):
    chance = random.Random(3)
    texts = [" ".join(chance.choices("The the a b c d e fé g, h".split(), k=chance.randrange(1, 60))) for _ in range(80)]
    rows = list(enumerate([*texts, None, "", " \n", "unseen words only", "word " * 20_000]))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, count string").repartition(3)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 1 << 12)
    monkeypatch.setattr(language_model, "HOT_WORDS", 2)
    for train in (docs, docs.where("doc_id < 60")):
        score = plain_model([r.text for r in train.collect()])
        assert result(LanguageModel(train).score(docs)) == {k: score(t) for k, t in rows}
    nothing = LanguageModel(docs.limit(0)).score(docs)
    assert nothing.where("train_tokens = 0 and base_score = 0").count() == len(rows)
    assert nothing.limit(0).count() == 0


def test_documents_table(spark, data_root):
    for name in ("odd", "sf0.01"):
        rows = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()}
        score = plain_model([t for k, t in rows.items() if zlib.crc32(str(k).encode()) % 10])
        got = result(document_perplexity(spark, f"{data_root}/{name}"))
        assert got == {k: score(t) for k, t in rows.items()}
