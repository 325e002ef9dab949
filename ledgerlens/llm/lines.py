"""Removal of lines that many documents repeat, with an index that can be undone.

The index holds one signed entry per distinct long line and document: adding
documents appends +1 entries and removing them -1 entries, so a removal restores
the earlier state exactly. ``publish`` sums the entries to exact reference counts
and writes, per shard of the line hash, the counted lines and a cuckoo filter of
them. Workers map both: the filter turns away the bulk of the lines and the exact
table decides the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import SPACE, SpanHasher, mix, text_blocks
from ledgerlens.llm.shared import array_folder, load_array, save_array, shard_bits, shard_of, stage

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SLOTS = 4
NO_ID = -(1 << 63)


class CuckooFilter:
    """Approximate set of 64-bit hashes with removal; works on whole arrays.

    A hash has a 16-bit tag and two buckets of four slots. It never denies a hash
    that it holds; it wrongly accepts about one in 8,000 others.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct hashes with room for a fifth more."""
        size = 1 << int(max(len(keys) * 1.25 / SLOTS, 1)).bit_length()
        while not (made := cls(np.zeros((size, SLOTS), np.uint16))).insert(keys):
            size *= 2
        return made

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (keys & np.uint64(0xFFFF)).astype(np.uint16)
        tags[tags == 0] = 1
        return tags, ((keys >> np.uint64(16)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def other(self, tags: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(tags.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> bool:
        """Add hashes; False if the filter is too full, which leaves it unusable."""
        tags, buckets = self.places(keys)
        chance = np.random.default_rng(7)
        for turn in range(500):
            if not len(tags):
                return True
            # One tag per bucket and turn; the others wait.
            _, first = np.unique(buckets, return_index=True)
            now = np.zeros(len(tags), bool)
            now[first] = True
            tag, bucket = tags[now], buckets[now]
            free = self.table[bucket] == 0
            slot = np.where(free.any(1), free.argmax(1), chance.integers(0, SLOTS, len(bucket)))
            if turn % 2 == 0:  # try the other bucket before pushing anything out
                full = ~free.any(1)
                moved = self.other(tag[full], bucket[full])
                self.table[bucket[~full], slot[~full]] = tag[~full]
                tags, buckets = np.concatenate((tags[~now], tag[full])), np.concatenate((buckets[~now], moved))
                continue
            out = self.table[bucket, slot].copy()
            self.table[bucket, slot] = tag
            tags, buckets = np.concatenate((tags[~now], out[out > 0])), np.concatenate((buckets[~now], self.other(out, bucket)[out > 0]))
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, buckets = self.places(keys)
        return (self.table[buckets] == tags[:, None]).any(1) | (self.table[self.other(tags, buckets)] == tags[:, None]).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Take out hashes that the filter holds."""
        tags, buckets = self.places(keys)
        for tag, bucket, second in zip(tags, buckets, self.other(tags, buckets), strict=True):
            at = bucket if (self.table[bucket] == tag).any() else second
            self.table[at, (self.table[at] == tag).argmax()] = 0


def line_spans(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, min_chars: int):
    """Every line's start and end, its hash (0 if its key is short), and each row's range of lines."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ranges = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    ends = np.append(starts[1:], len(data) + 1) - 1
    last = ranges[1:] - 1  # a row's last line ends with the row, not before a break
    ends[last] = offsets[1:]
    solid = np.concatenate(([-1], np.flatnonzero(~SPACE[data]), [len(data)]))
    left = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    right = np.maximum(solid[np.searchsorted(solid, ends) - 1] + 1, left)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    keys = np.zeros(len(starts), np.uint64)
    long = np.flatnonzero(letters[right] - letters[left] >= min_chars)
    keys[long] = hasher(data, left[long], right[long])
    return starts, ends, keys, ranges


def line_entries(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (key, doc_id) per document row and distinct long line in it."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_blocks(batch.column(1)):
                _, _, keys, ranges = line_spans(data, offsets, hasher, min_chars)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(ranges))[keys > 0]
                keys = keys[keys > 0]
                order = np.lexsort((keys, rows))
                keys, rows = keys[order], rows[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), ids.take(pa.array(rows[new] + first))], ["key", "doc_id"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(entries, "key long, doc_id long")


class LineIndex:
    """Counts in how many documents each long line stands.

    ``add`` and ``remove`` take documents; ``publish`` makes the counts so far
    effective for ``clean``. Removing documents that were added undoes them.
    """

    def __init__(self, spark: SparkSession, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> None:
        self.spark, self.min_chars, self.min_documents = spark, min_chars, min_documents
        self.entries: DataFrame | None = None
        self.folder, self.bits = "", 0

    def _append(self, entries: DataFrame) -> None:
        self.entries = entries if self.entries is None else self.entries.unionByName(entries)

    def add(self, docs: DataFrame) -> LineIndex:
        self._append(stage(line_entries(docs, self.min_chars).withColumn("n", F.lit(1)), "line-entries"))
        return self

    def remove(self, docs: DataFrame) -> LineIndex:
        self._append(stage(line_entries(docs, self.min_chars).withColumn("n", F.lit(-1)), "line-entries"))
        return self

    def references(self) -> DataFrame:
        """Exact table of the lines in enough documents: key, n_docs, keeper (largest doc_id)."""
        held = self.entries.groupBy("key", "doc_id").agg(F.sum("n").alias("n")).where("n > 0")
        return held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= self.min_documents)

    def publish(self) -> LineIndex:
        """Write the reference tables and filters for ``clean``.

        With the same number of shards as before, a shard's filter is carried over:
        lines that fell below the threshold leave it and new ones enter.
        """
        table = stage(self.references(), "line-references")
        bits, old, old_bits = shard_bits(table.count()), self.folder, self.bits
        folder = array_folder(self.spark, "line-shards")

        def write(group: pa.Table) -> pa.Table:
            number = group.column("shard")[0].as_py()
            keys = group.column("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            keys = keys[order]
            before = load_array(old, f"key-{number}") if old and old_bits == bits else None
            made = None
            if before is not None:
                made = CuckooFilter(np.array(load_array(old, f"filter-{number}")))
                made.remove(np.setdiff1d(before, keys))
                added = np.setdiff1d(keys, before)
                if len(keys) > made.table.size * 0.9 or not made.insert(added):
                    made = None
            save_array(folder, f"filter-{number}", (made or CuckooFilter.of(keys)).table)
            save_array(folder, f"keeper-{number}", group.column("keeper").fill_null(NO_ID).to_numpy()[order])
            save_array(folder, f"key-{number}", keys)
            return pa.table({"n": pa.array([len(keys)], pa.int64())})

        table.withColumn("shard", shard_of(F.col("key"), bits)).groupBy("shard").applyInArrow(write, "n long").agg(F.sum("n")).collect()
        self.folder, self.bits = folder, bits
        return self

    def clean(self, docs: DataFrame, counts: bool = False) -> DataFrame:
        """Documents without the lines that enough documents hold, except in each line's keeper.

        All columns stay; ``text`` is rewritten and an ``n_chars`` column follows it.
        With ``counts``, returns doc_id, text, n_lines and n_dropped instead. A row
        without doc_id keeps such a line only if no document with an id holds it.
        Rows that share a doc_id are one document and are treated alike.
        """
        folder, bits, min_chars = self.folder, self.bits, self.min_chars
        docs = docs.withColumn("text", F.col("text").cast("string"))
        if counts:
            docs = docs.select(F.col("doc_id").cast("long"), "text")
        elif "n_chars" in docs.columns:
            docs = docs.withColumn("n_chars", F.col("n_chars").cast("long"))
        names = docs.columns

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, shards = SpanHasher(), {}

            def keepers(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """Which lines are counted ones, and the document that keeps each."""
                found, keeper = np.zeros(len(keys), bool), np.full(len(keys), NO_ID)
                numbers = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                for number in np.unique(numbers[keys > 0]):
                    if number not in shards:
                        shards[number] = [load_array(folder, f"{x}-{number}") for x in ("filter", "key", "keeper")]
                    table, held, kept_by = shards[number]
                    if table is None:
                        continue
                    at = np.flatnonzero((numbers == number) & (keys > 0))
                    at = at[CuckooFilter(table).contains(keys[at])]
                    place = np.minimum(np.searchsorted(held, keys[at]), len(held) - 1)
                    exact = held[place] == keys[at]
                    found[at[exact]], keeper[at[exact]] = True, kept_by[place[exact]]
                return found, keeper

            for batch in batches:
                column = batch.column(names.index("text"))
                ids = batch.column(names.index("doc_id")).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                texts, n_lines, n_dropped = [], [], []
                for first, data, offsets in text_blocks(column):
                    starts, ends, keys, ranges = line_spans(data, offsets, hasher, min_chars)
                    found, keeper = keepers(keys)
                    drop = found & (keeper != np.repeat(ids[first:first + len(offsets) - 1], np.diff(ranges)))
                    dropped = np.add.reduceat(drop, ranges[:-1], dtype=np.int64)
                    part = column.slice(first, len(offsets) - 1)
                    if dropped.any():
                        rows, raw = part.to_pylist(), data.tobytes()
                        for row in np.flatnonzero(dropped):
                            kept = np.arange(ranges[row], ranges[row + 1])
                            rows[row] = b"\n".join(raw[starts[x]:ends[x]] for x in kept[~drop[kept]]).decode()
                        part = pa.array(rows, column.type)
                    texts.append(part)
                    n_lines.append(np.diff(ranges))
                    n_dropped.append(dropped)
                text = pa.concat_arrays(texts) if texts else column
                arrays = list(batch.columns)
                arrays[names.index("text")] = text
                if counts:
                    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_lines, n_dropped)]
                    yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, joined)], [*names, "n_lines", "n_dropped"])
                    continue
                yield pa.RecordBatch.from_arrays(arrays, names)

        schema = docs.schema
        if counts:
            schema = type(schema)(list(schema)).add("n_lines", "long").add("n_dropped", "long")
        cleaned = docs.mapInArrow(rewrite, schema)
        return cleaned.withColumn("n_chars", F.length("text").cast("long")) if not counts and "n_chars" in names else cleaned


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line removal over the ``documents`` table, with a digest of each text that is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned = LineIndex(spark).add(docs).publish().clean(docs, counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
