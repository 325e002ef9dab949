"""Stretches of words that repeat with a period, found online by dyadic square catching.

Words are appended to a stream. For every power of two L, each completed block of L
words gets a catcher, which compares every later suffix of L words that starts 2L - 1
to 4L - 2 words behind it. A square, that is a passage followed at once by itself,
always trips one: half of it holds a whole block if it is 2L - 1 words or longer. So
each appended word advances two comparisons per L. Catches of one period that adjoin
belong to one run, which is then extended to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import BASE, SPACE, SpanHasher, mix, text_blocks, word_spans

MIN_WORDS = 12
#: Words that are appended at once.
APPENDED = 1 << 17
RUN = "struct<start: long, length: long, period: long>"


class SquareCatchers:
    """Finds all runs of a stream of word hashes that is appended piece by piece.

    ``longest`` bounds the length of a run, and with it the work, where it is known.
    """

    def __init__(self, longest: int | None = None) -> None:
        self.longest = longest
        self.words = np.zeros(0, np.uint64)
        #: The least period known to have repeated up to each word, or 0, and the first word of that stretch.
        self.period, self.since = np.zeros(0, np.int64), np.zeros(0, np.int64)
        #: By level: hashes that wait for longer suffixes, hashes of blocks, and catches (period, start, words).
        self.tails: list[np.ndarray] = []
        self.blocks: list[np.ndarray] = []
        self.caught: list[list[np.ndarray]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words and compare the suffixes that they complete."""
        fresh, first, level = words, len(self.words), 0
        self.words = np.concatenate((self.words, words))
        self.period, self.since = (np.concatenate((x, np.zeros(len(words), np.int64))) for x in (self.period, self.since))
        while len(fresh) and (self.longest is None or 3 * (1 << level) - 1 <= self.longest):
            length = 1 << level
            if level == len(self.tails):
                self.tails.append(words[:0])
                self.blocks.append(words[:0])
                self.caught.append([])
            self.blocks[level] = blocks = np.concatenate((self.blocks[level], fresh[-first % length::length]))
            near = (np.arange(first, first + len(fresh)) - 2 * length + 1) // length
            for block in (near, near - 1):  # the smaller period first
                hit = np.flatnonzero((block >= 0) & (blocks[np.maximum(block, 0)] == fresh))
                self._catch(level, block[hit] * length, first + hit)
            held = np.concatenate((self.tails[level], fresh))
            first -= len(self.tails[level])
            self.tails[level] = held[-length:].copy()
            fresh = mix(held[:-length] * np.uint64(BASE) + held[length:])
            level += 1

    def _catch(self, level: int, starts: np.ndarray, later: np.ndarray) -> None:
        """Keep the equal blocks and suffixes that no run of a smaller period explains."""
        length, period = 1 << level, later - starts
        known = self.period[later + length - 1]
        new = (known == 0) | (self.since[later + length - 1] > starts) | (period % np.maximum(known, 1) > 0)
        segments = self._joined(period[new], starts[new], np.full(np.count_nonzero(new), length))
        self.caught[level].append(segments)
        for period, start, same in segments[segments[:, 2] >= segments[:, 0]].tolist():
            inner = start + period - 1
            if self.period[inner] == period:
                start = self.since[inner]
            part = slice(inner + 1, inner + 1 + same)
            unknown = self.period[part] == 0
            self.period[part][unknown], self.since[part][unknown] = period, start

    @staticmethod
    def _joined(period: np.ndarray, start: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Rows (period, start, words) with those of one period joined where one ends as the next starts."""
        order = np.lexsort((start, period))
        period, start, same = period[order], start[order], same[order]
        new = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (start[1:] != (start + same)[:-1]))[:len(period)])
        return np.stack((period[new], start[new], np.add.reduceat(same, new) if len(new) else same), 1)

    def _is_least(self, start: int, period: int) -> bool:
        """Whether the two periods from ``start`` don't repeat with a part of the period."""
        rest, factor = period, 2
        while rest > 1:
            if factor * factor > rest:
                factor = rest
            if rest % factor == 0:
                part = period // factor
                if np.array_equal(self.words[start:start + 2 * period - part], self.words[start + part:start + 2 * period]):
                    return False
                while rest % factor == 0:
                    rest //= factor
            factor += 1
        return True

    def runs(self, min_words: int = MIN_WORDS) -> np.ndarray:
        """Rows (start, length, period) of all maximal runs so far, by start and period.

        A run is at least ``min_words`` words and two periods long; its period is the smallest.
        """
        found = [np.zeros((0, 3), np.int64)]
        for level, caught in enumerate(self.caught):
            length = 1 << level
            period, start, same = self._joined(*np.concatenate(caught).T).T
            # ``same`` words equal those a period later; under a block's length more may on either side.
            long = same + 2 * (length - 1) >= np.maximum(min_words - period, period)
            period, start, same = period[long], start[long], same[long]
            step = max(1, (1 << 18) // length)
            for low in range(0, len(period), step):
                p, a, n = (x[low:low + step] for x in (period, start, same))
                left, right = self._equal(self.words, a - 1, -1, p, length), self._equal(self.words, a + n, 1, p, length)
                found.append(np.stack((a - left, n + left + right + p, p), 1))
        runs = np.concatenate(found)
        runs = runs[runs[:, 1] >= np.maximum(min_words, 2 * runs[:, 2])]
        runs = runs[np.array([self._is_least(start, period) for start, _, period in runs.tolist()], bool)]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    @staticmethod
    def _equal(words: np.ndarray, first: np.ndarray, step: int, period: np.ndarray, length: int) -> np.ndarray:
        """How many words in a row, fewer than ``length``, equal those a period later."""
        at = first[:, None] + step * np.arange(length)
        later = at + period[:, None]
        inside = (at >= 0) & (later < len(words))
        same = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, later, 0)])
        same[:, -1] = False  # a whole block would have been caught
        return same.argmin(1)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranges: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words with one space between them."""
    counts = np.concatenate(([0], np.cumsum(kept)))[ranges]
    starts, ends = starts[kept], ends[kept]
    chosen, out = np.zeros(len(data) + 1, np.int8), np.append(data, np.uint8(0))
    chosen[starts] = 1
    chosen[ends] -= 1
    chosen = np.cumsum(chosen, dtype=np.int8).astype(bool)
    last = np.zeros(len(starts), bool)
    last[counts[1:][np.diff(counts) > 0] - 1] = True
    gaps = ends[~last]  # white space follows, since the row has another word
    chosen[gaps], out[gaps] = True, 0x20
    offsets = np.concatenate(([0], np.cumsum(ends - starts + ~last)))[counts]
    return pa.Array.from_buffers(pa.large_string(), len(ranges) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[chosen])])


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``collapsed`` per row of (doc_id, text).

    ``runs`` are the maximal stretches of ``min_words`` words or more that repeat with a
    period of at most half their length, by start and period; words count from 0 and
    differ by case. ``collapsed`` is the text with one period of each run, its words
    joined by single spaces. A NULL text is an empty one and has no runs. Other columns
    are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold=False)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                starts, ends, ranges = word_spans(data, offsets, ~SPACE)
                n_words = np.diff(ranges)
                # One stream holds all texts, with a word of its own behind each, so that no run crosses over.
                stream = np.insert(hasher(data, starts, ends), ranges[1:], mix(np.arange(len(n_words), dtype=np.uint64) + np.uint64(BASE)))
                catchers = SquareCatchers(int(n_words.max()))
                for low in range(0, len(stream), APPENDED):
                    catchers.append(stream[low:low + APPENDED])
                runs = catchers.runs(min_words)
                begins = ranges[:-1] + np.arange(len(n_words))
                row = np.searchsorted(begins, runs[:, 0], "right") - 1
                runs[:, 0] -= begins[row]
                edges = np.zeros(len(starts) + 1, np.int32)
                np.add.at(edges, ranges[row] + runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, ranges[row] + runs[:, 0] + runs[:, 1], -1)
                text = joined_words(data, starts, ends, ranges, np.cumsum(edges[:-1]) == 0)
                parts = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(n_words) + 1)), pa.int32()), parts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n_words)), pa.array(n_words), lists, text.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(collapse, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, runs array<{RUN}>, collapsed string")


def summarize_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row: n_runs, the longest run, and digests of all runs and of the collapsed text.

    The longest run is given by start, length, period and exponent_milli (a thousand
    times its length in periods); of equally long ones the first counts, then the one
    of smaller period. These are NULL without a run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs, min_words).withColumn("best", best)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.shorter")).alias("period"),
                        F.expr("-(1000 * best.length div best.shorter)").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
