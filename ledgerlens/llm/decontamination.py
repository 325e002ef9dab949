"""Benchmark passages in documents, found by Wu-Manber search over words.

Every window of a benchmark item is a pattern. Documents are read from one possible
window end to the next: a table says for each pair of words how many words can be
skipped because no pattern has the pair nearer to its end. Where nothing can be
skipped, the patterns that end with the pair are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import ALPHANUMERIC, BASE, SpanHasher, mix, text_blocks, word_spans

WINDOW = 13
TABLE = 1 << 16
#: Document words that one lane of the search covers.
LANE = 512
#: Bytes of benchmark text that one pass over a document's words looks for; more take more passes.
PASS_BYTES = 1 << 25


class WindowSearch:
    """Patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray) -> None:
        count, self.length = patterns.shape
        self.pair = self.length > 1
        blocks = self.blocks(patterns[:, :-1], patterns[:, 1:]) if self.pair else patterns
        self.shift = np.full(TABLE, blocks.shape[1], np.int64)
        for place in range(blocks.shape[1]):
            np.minimum.at(self.shift, (blocks[:, place] % np.uint64(TABLE)).astype(np.int64), blocks.shape[1] - 1 - place)
        order = np.argsort(blocks[:, -1], kind="stable")
        self.ends, self.patterns, self.items = blocks[order, -1], patterns[order], items[order]

    @staticmethod
    def blocks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(left * np.uint64(BASE) + right)

    def find(self, words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of the occurrences, and their items; an occurrence lies within one range."""
        first, last = ranges[:-1] + self.length - 1, ranges[1:]
        lanes = np.maximum(-(-(last - first) // LANE), 0)
        at = np.repeat(first, lanes) + (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
        stop = np.minimum(at + LANE, np.repeat(last, lanes))
        stops: list[np.ndarray] = []
        while len(at):
            ends = self.blocks(words[at - 1], words[at]) if self.pair else words[at]
            skip = self.shift[(ends % np.uint64(TABLE)).astype(np.int64)]
            stops.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        at = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        ends = self.blocks(words[at - 1], words[at]) if self.pair else words[at]
        low, high = np.searchsorted(self.ends, ends), np.searchsorted(self.ends, ends, "right")
        found, items = [], []
        while (more := low < high).any():
            at, low, high = at[more], low[more], high[more]
            same = np.ones(len(at), bool)
            for back in range(self.length):
                same[same] = words[at[same] - back] == self.patterns[low[same], self.length - 1 - back]
            found.append(at[same])
            items.append(self.items[low[same]])
            low = low + 1
        return (np.concatenate(found), np.concatenate(items)) if found else (np.zeros(0, np.int64),) * 2


def searches(texts: list[str | None]) -> list[WindowSearch]:
    """One search per window length: items of WINDOW words or more have windows of that length."""
    hasher, windows, items = SpanHasher(), {}, {}
    for first, data, offsets in text_blocks(pa.array(texts, pa.string())):
        starts, ends, ranges = word_spans(data, offsets, ALPHANUMERIC)
        words = hasher(data, starts, ends)
        for row, (a, b) in enumerate(zip(ranges[:-1], ranges[1:], strict=True)):
            if b > a:
                made = np.lib.stride_tricks.sliding_window_view(words[a:b], min(WINDOW, b - a))
                windows.setdefault(made.shape[1], []).append(made)
                items.setdefault(made.shape[1], []).append(np.full(len(made), first + row))
    return [WindowSearch(np.concatenate(windows[n]), np.concatenate(items[n])) for n in sorted(windows)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``row`` (its columns), n_words, ``covered`` (ranges of words inside
    occurrences, end exclusive) and ``items`` (item_ids that occur, as sorted strings).

    Words are runs of letters, digits and characters beyond ASCII. A NULL text has
    none. Items without words or without item_id are not looked for. The benchmark is
    searched in passes of PASS_BYTES, so that its size is not bounded.
    """
    known = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("item is not null and text is not null")
    passes = int((known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) + 1
    covered = "array<struct<first: long, last: long>>"
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast(covered).alias("covered"), F.array().cast("array<string>").alias("items"))

    def search(part: int):
        rows = known.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).orderBy("item", "text").toArrow()
        names, patterns = rows.column("item").to_pylist(), searches(rows.column("text").to_pylist())

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = SpanHasher()
            for batch in batches:
                sizes, ranges_held, items_held = [], batch.column(2).to_pylist(), batch.column(3).to_pylist()
                for first, data, offsets in text_blocks(pc.struct_field(batch.column(0), "text").cast(pa.string())):
                    starts, ends, ranges = word_spans(data, offsets, ALPHANUMERIC)
                    words = hasher(data, starts, ends)
                    sizes.append(np.diff(ranges))
                    edges, seen = np.zeros(len(words) + 1, np.int64), set()
                    for one in patterns:
                        at, items = one.find(words, ranges)
                        np.add.at(edges, at - one.length + 1, 1)
                        np.add.at(edges, at + 1, -1)
                        seen.update(zip((np.searchsorted(ranges, at, "right") - 1).tolist(), items.tolist(), strict=True))
                    inside = np.cumsum(edges) > 0
                    for row in {row for row, _ in seen}:
                        a, b = ranges[row], ranges[row + 1]
                        hit = inside[a:b].copy()
                        for old in ranges_held[first + row]:
                            hit[old["first"]:old["last"]] = True
                        turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).tolist()
                        ranges_held[first + row] = [{"first": x, "last": y} for x, y in zip(turns[::2], turns[1::2], strict=True)]
                    for row, item in seen:
                        items_held[first + row] = sorted({*items_held[first + row], names[item]})
                n_words = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(ranges_held, batch.schema.field(2).type), pa.array(items_held, batch.schema.field(3).type)], batch.schema.names)
        return scan

    for part in range(passes):
        found = found.mapInArrow(search(part), found.schema)
    n_hit = F.aggregate("covered", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth stands in the benchmark, with all their columns."""
    return benchmark_hits(docs, benchmark).where(~F.col("contaminated")).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text of ``documents`` stands in ``benchmark``, and in which items."""
    hits = benchmark_hits(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    return hits.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
