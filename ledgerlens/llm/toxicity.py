"""Toxic words and documents by a linear-chain conditional random field.

Labels mark documents, so training first derives word labels: it picks the word
beginnings that best explain the toxic documents and don't occur in clean ones. The
field then learns weights of words and their beginnings and of the steps between the
labels. Forward-backward marginals give each word's probability, their sum the
document's score, and likely words the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labels import held_out, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6, 7, 8)
CACHED_WORDS = 400_000
BATCH_WORDS = 1 << 20


def features(word: str) -> list[str]:
    """The whole word, marked by a space, and its beginnings."""
    word = word.lower()
    return [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def explaining_features(texts: list[str], toxic: list[int]) -> set[str]:
    """Features that explain the toxic documents: greedily the one in most of those left.

    A feature needs three toxic documents and at most a sixth as many clean ones.
    Copies would lend weight to their chance words, so documents that share their
    two least three-word hashes count as one.
    """
    holders, clean, seen = defaultdict(set), Counter(), set()
    for row, (text, y) in enumerate(zip(texts, toxic, strict=True)):
        words = WORD.findall(text.lower())
        key = tuple(sorted({crc32(" ".join(x).encode()) for x in zip(words, words[1:], words[2:], strict=False)})[:2]) or row
        own = {f for word in set(words) for f in features(word)}
        if not y:
            clean.update(own)
        elif key not in seen:
            seen.add(key)
            for f in own:
                holders[f].add(row)
    holders = {f: rows for f, rows in holders.items() if len(rows) >= 3 and 6 * clean[f] <= len(rows)}
    # All beginnings that stand in many toxic documents count, and then what explains the rest.
    enough = max(8, len(seen) // 50)
    chosen = {f for f, rows in holders.items() if len(rows) >= enough}
    left = set().union(*holders.values()).difference(*(holders[f] for f in chosen)) if holders else set()
    while left:
        best = max(holders, key=lambda f: (len(holders[f] & left), f))
        if len(holders[best] & left) < 3:
            break
        chosen.add(best)
        left -= holders[best]
    return chosen


class ToxicityField:
    """Weights of features and steps; ``marginals`` runs all texts of a batch side by side."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.bias, self.steps, self.scale = -6.0, np.zeros((2, 2)), np.array([1.0, 0.0])
        self.known: dict[str, float] = {}

    def emissions(self, words: list[str]) -> np.ndarray:
        """Log-odds of each word by itself."""
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        found = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        if len(known) > CACHED_WORDS:
            known.clear()
        return found

    def marginals(self, odds: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected counts of the four steps."""
        e, t = np.exp(np.clip(odds, -40, 40)), np.exp(self.steps)
        order = np.argsort(ranges[:-1] - ranges[1:], kind="stable")
        start, size = ranges[:-1][order], np.diff(ranges)[order]
        # Texts still running at each place, longest first.
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        ahead, behind = np.empty_like(e), np.ones_like(e)
        for place, n in enumerate(active):
            at = start[:n] + place
            ahead[at] = e[at] * ((t[0, 1] + ahead[at - 1] * t[1, 1]) / (t[0, 0] + ahead[at - 1] * t[1, 0]) if place else 1.0)
        for place in range(len(active) - 2, -1, -1):
            at = start[:active[place + 1]] + place
            after = e[at + 1] * behind[at + 1]
            behind[at] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
        joint = ahead * behind
        inner = np.ones(len(e), bool)
        inner[ranges[:-1][np.diff(ranges) > 0]] = False
        left, right = ahead[np.flatnonzero(inner) - 1], (e * behind)[inner]
        cells = np.stack([np.full(len(left), t[0, 0]), t[0, 1] * right, t[1, 0] * left, t[1, 1] * left * right])
        return joint / (1 + joint), (cells / cells.sum(0)).sum(1).reshape(2, 2)

    def fit(self, texts: list[str], toxic: list[int], turns: int = 25) -> ToxicityField:
        """Gradient ascent on the likelihood of the derived word labels, then of the documents' labels."""
        chosen = explaining_features(texts, toxic)
        if not chosen:
            return self
        # The field learns from the toxic texts and as many clean ones; the last step uses all.
        clean = [row for row, y in enumerate(toxic) if not y][:sum(toxic)]
        rows = [row for row, y in enumerate(toxic) if y] + clean
        words = [WORD.findall(texts[row].lower()) for row in rows]
        ranges = np.concatenate(([0], np.cumsum([len(w) for w in words])))
        kinds: dict[str, int] = {}
        index = np.array([kinds.setdefault(w, len(kinds)) for own in words for w in own], np.int64)
        used: dict[str, int] = {}
        marked, pairs = np.zeros(len(kinds)), []
        frequent = Counter(f for w in kinds for f in features(w))
        for word, kind in kinds.items():
            own = features(word)
            marked[kind] = any(f in chosen for f in own)
            pairs += [(kind, used.setdefault(f, len(used))) for f in own if f in chosen or frequent[f] > 2]
        kind, feature = np.array(pairs, np.int64).reshape(-1, 2).T
        truth = marked[index] * np.repeat(np.asarray(toxic)[rows], np.diff(ranges))
        both = np.ones(len(index), bool)
        both[ranges[:-1][np.diff(ranges) > 0]] = False
        after, before = truth[both].astype(int), truth[np.flatnonzero(both) - 1].astype(int)
        counted = np.bincount(2 * before + after, minlength=4).reshape(2, 2)
        weights, squares = np.zeros(len(used)), np.full(len(used), 1e-6)
        step_squares, bias_square = np.full((2, 2), 1e-6), 1e-6
        for _ in range(turns):
            odds = self.bias + np.bincount(kind, weights[feature], len(kinds))
            p, expected = self.marginals(odds[index], ranges)
            missing = np.bincount(index, truth - p, len(kinds))
            slope = np.bincount(feature, missing[kind], len(used)) - 0.01 * weights
            squares += slope**2
            weights += 1.0 * slope / np.sqrt(squares)
            step_squares += (counted - expected) ** 2
            self.steps += 0.2 * (counted - expected) / np.sqrt(step_squares)
            bias_square += missing.sum() ** 2
            self.bias += 0.3 * missing.sum() / np.sqrt(bias_square)
        self.weights = {f: float(weights[k]) for f, k in used.items() if abs(weights[k]) > 1e-3}
        self.known.clear()
        # One-variable logistic regression from the expected number of toxic words to the label.
        odds = [self.emissions(WORD.findall(text)) for text in texts]
        ranges = np.concatenate(([0], np.cumsum([len(x) for x in odds])))
        p, _ = self.marginals(np.concatenate(odds), ranges)
        x, y = self.amount(p, ranges), np.asarray(toxic, float)
        design = np.stack([x, np.ones_like(x)])
        for _ in range(30):
            q = 1 / (1 + np.exp(-np.clip(self.scale @ design, -30, 30)))
            curve = (design * (q * (1 - q))) @ design.T + 0.05 * np.eye(2)
            self.scale = self.scale + np.linalg.solve(curve, design @ (y - q) - 0.05 * self.scale)
        return self

    @staticmethod
    def amount(p: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(np.where(p > 0.05, p, 0))))
        return np.log(total[ranges[1:]] - total[ranges[:-1]] + 0.02)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> ToxicityField:
    """Fit on at most ``max_rows`` labelled documents that aren't held out; without toxic ones, all score low."""
    return ToxicityField().fit(*labelled_sample(docs, labels, "toxic", max_rows))


def score_toxicity(docs: DataFrame, field: ToxicityField) -> DataFrame:
    """doc_id, held_out, score, predicted and ``spans`` of likely toxic words, in code points, per row.

    A NULL text is an empty one; a text without words scores as one without toxic words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([pa.field("first", pa.int64()), pa.field("last", pa.int64())]))

        def judged(part: pa.RecordBatch, odds: list[np.ndarray]) -> pa.RecordBatch:
            ranges = np.concatenate(([0], np.cumsum([len(x) for x in odds])))
            p, _ = field.marginals(np.concatenate(odds), ranges)
            scores = 1 / (1 + np.exp(-np.clip(field.scale[0] * field.amount(p, ranges) + field.scale[1], -30, 30)))
            spans: list[list[dict[str, int]]] = [[] for _ in odds]
            likely = np.flatnonzero(p >= 0.5)
            rows = np.searchsorted(ranges, likely, "right") - 1
            for row in np.unique(rows).tolist():
                places = set((likely[rows == row] - ranges[row]).tolist())
                spans[row] = [{"first": m.start(), "last": m.end()} for k, m in enumerate(WORD.finditer(part.column(2)[row].as_py())) if k in places]
            return pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, spans_type)], ["doc_id", "held_out", "score", "predicted", "spans"])

        for batch in batches:
            first, odds, size = 0, [], 0
            for row, text in enumerate(batch.column(2)):
                odds.append(field.emissions(WORD.findall(text.as_py() or "")))
                size += len(odds[-1])
                if size > BATCH_WORDS or row == batch.num_rows - 1:
                    yield judged(batch.slice(first, row + 1 - first), odds)
                    first, odds, size = row + 1, [], 0

    chosen = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double, predicted int, spans array<struct<first: long, last: long>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table by a field fitted on its ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
