"""Fingerprints of texts whose likeness follows edit distance.

A random walk reads the text character by character and repeats each a random number
of times, which depends only on the character and the place in the output. Two texts
walk alike until an edit, and fall into step again soon after it, so few edits change
few places of the output. The fingerprint samples the output at fixed places: edit
distance becomes Hamming distance between fingerprints. Samples of its symbols serve
as bands for finding similar texts, which are then compared in full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.hashing import mix
from ledgerlens.llm.shared import stage

SAMPLES = 128
SYMBOLS = "0123456789abcdef"
#: Symbol of places beyond the end of a text.
PAD = "."
PERIOD = 1 << 12
#: Texts shorter than this share one scale of sample places.
LEAST = 64
BLOCK_CHARS = 1 << 21
BANDS, BAND_SYMBOLS = 24, 8
#: Independent walks in the search for similar texts; after an edit, one walk may fall into step late.
WALKS = 6
#: Documents after each one, in the order of a band's symbols, that it is compared with.
NEIGHBOURS = 16
LOWEST_ID = -(1 << 63)


def walk_steps(walk: int) -> np.ndarray:
    """How often a character of each class is repeated from each place of the output (mean 2)."""
    chance = mix(np.arange(16 * PERIOD, dtype=np.uint64) + np.uint64((1 + walk) << 40)).reshape(16, PERIOD)
    return np.minimum(np.log2(2.0**64 / (chance.astype(float) + 1)).astype(np.int64) + 1, 16)


def fingerprints(texts: list[str], walk: int = 0) -> list[str]:
    """A scale of two digits, and the symbols sampled at it and at the next scale.

    Scales double, so texts whose lengths differ a little have one in common.
    """
    steps = walk_steps(walk)
    places = np.sort(mix(np.arange(SAMPLES, dtype=np.uint64)).astype(float) / 2.0**64)
    kinds = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    kinds = (mix(kinds.astype(np.uint64) + np.uint64(7)) & np.uint64(15)).astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    order = np.argsort(-sizes, kind="stable")
    start, at = first[:-1][order], np.zeros(len(texts), np.int64)
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    reached = np.empty(len(kinds), np.int64)
    for place, n in enumerate(active.tolist()):
        here, now = start[:n] + place, at[:n]
        now += steps[kinds[here], now & (PERIOD - 1)]
        reached[here] = now
    symbols, made = np.frombuffer((SYMBOLS + PAD).encode(), np.uint8), []
    for row, size in enumerate(sizes.tolist()):
        scale = max(size - 1, LEAST - 1).bit_length()
        wanted = np.concatenate([places * (2 << scale), places * (4 << scale)]).astype(np.int64)
        char = np.searchsorted(reached[first[row]:first[row + 1]], wanted, "right")
        found = np.append(kinds[first[row]:first[row + 1]], 16)[char]
        made.append(f"{scale:02d}" + symbols[found].tobytes().decode())
    return made


def likeness(a: str, b: str) -> float:
    """Share of equal symbols at a common scale, places beyond both ends left out; 0 without a common scale."""
    if a == b:
        return 1.0
    apart = int(a[:2]) - int(b[:2])
    if abs(apart) > 1:
        return 0.0
    x, y = (np.frombuffer(s[2 + SAMPLES * later:2 + SAMPLES * (later + 1)].encode(), np.uint8) for s, later in ((a, apart < 0), (b, apart > 0)))
    used = (x != ord(PAD)) | (y != ord(PAD))
    return float(((x == y) & used).sum() / max(used.sum(), 1))


def sketch(docs: DataFrame, walk: int = 0) -> DataFrame:
    """doc_id, n_chars and fingerprint per row; a NULL text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(low, 500) for low in range(0, batch.num_rows, 500)):
                texts = part.column(1).fill_null("").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(fingerprints(texts, walk), pa.string())], ["doc_id", "n_chars", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


def edit_distance(a: str, b: str) -> int:
    """Fewest characters to insert, delete or replace; a column of the table is held in the bits of two integers."""
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    same = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - same], b[:len(b) - same]
    places: dict[str, int] = {}
    for place, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << place
    full = (1 << len(a)) - 1
    more, less = full, 0
    for char in b:
        equal = places.get(char, 0)
        level = ((((equal & more) + more) ^ more) | equal | less) & full
        right, left = (less | (full ^ (level | more))) << 1 | 1, (level & more) << 1
        more, less = (left | (full ^ (level | right) & full)) & full, right & level
    return len(b) + more.bit_count() - less.bit_count()


def similar_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, group): documents joined by texts of which a share of ``least`` or more is the same.

    That share is 1 less the edit distance over the longer length. It is computed for
    pairs whose fingerprints by one of several independent walks share a band and are
    alike by ``least`` too, unless other links join the two already. Equal texts count
    as one. ``group`` is the smallest doc_id reached. The search is approximate: edits
    spread over the whole text can part the fingerprints of texts that are alike.
    Rows without doc_id are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null").withColumn("digest", F.sha2("text", 256))
    texts = stage(rows.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("text").alias("text")), "texts")
    equal = rows.select("doc_id", "digest").join(texts.select("id", "digest"), "digest").select(F.col("id").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    prints = [stage(sketch(texts.select(F.col("id").alias("doc_id"), "text"), walk).select(F.col("doc_id").alias("id"), "fingerprint"), "fingerprints") for walk in range(WALKS)]
    links = stage(equal.unionByName(confirmed(reduce(DataFrame.unionByName, [hub_pairs(p, least) for p in prints]), texts, least)), "similar")
    labels = components(links)
    near = reduce(DataFrame.unionByName, [neighbour_pairs(p, least) for p in prints]).distinct()
    for end in ("a", "b"):
        near = near.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    apart = near.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    labels = components(links.unionByName(confirmed(apart, texts, least)))
    return docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").join(labels, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("group"))


def confirmed(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts differ by few enough edits."""
    def close(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(a, b) <= (1 - least) * max(len(a), len(b)) + 1e-9 for a, b in zip(x, y, strict=True)], dtype=bool)

    both = pairs.distinct()
    for end, text in (("a", "x"), ("b", "y")):
        both = both.join(texts.select(F.col("id").alias(end), F.col("text").alias(text)), end)
    return both.where(F.pandas_udf(close, "boolean")("x", "y")).select("a", "b")


def band_places() -> np.ndarray:
    """Per band, the sample places that define it, and then all places in an order of its own."""
    chance = np.random.default_rng(9)
    picks = chance.integers(0, SAMPLES, (BANDS, BAND_SYMBOLS))
    return np.hstack([picks, chance.permuted(np.tile(np.arange(SAMPLES), (BANDS, 1)), axis=1)])


def hub_pairs(prints: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of each band's smallest document and those alike, which keeps large groups in one piece."""
    places = band_places()[:, :BAND_SYMBOLS]

    def band(k: int, later: int) -> Column:
        symbols = [F.substring("fingerprint", int(3 + SAMPLES * later + p), 1) for p in places[k]]
        return F.concat(F.lit(f"{k}:"), (F.substring("fingerprint", 1, 2).cast("int") + later).cast("string"), F.lit(":"), *symbols)

    bands = stage(prints.select("id", "fingerprint", F.explode(F.array(*(band(k, later) for k in range(BANDS) for later in (0, 1)))).alias("band")), "bands")
    hubs = bands.groupBy("band").agg(F.min(F.struct("id", "fingerprint")).alias("hub"))
    pairs = bands.join(hubs, "band").where("id <> hub.id").select(F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.fingerprint").alias("x"), F.col("fingerprint").alias("y")).dropDuplicates(["a", "b"])
    alike = F.pandas_udf(lambda x, y: pd.Series([likeness(a, b) for a, b in zip(x, y, strict=True)], dtype=float), "double")
    return pairs.where(alike("x", "y") >= least).select("a", "b")


def neighbour_pairs(prints: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of alike documents that are near each other in a band sorted by all its symbols.

    Sorting splits a band on as many more symbols as it takes to tell its documents
    apart, so near copies meet in bands of any size. The order is a global one, and
    no band has to fit into one task.
    """
    places = band_places()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(low, 500) for low in range(0, batch.num_rows, 500)):
                rows = np.frombuffer("".join(part.column(1).to_pylist()).encode(), np.uint8).reshape(part.num_rows, -1)
                scale = (rows[:, :2] - ord("0")) @ np.array([10, 1], np.uint8)
                for later in (0, 1):
                    key = np.empty((len(rows), BANDS, 2 + places.shape[1]), np.uint8)
                    key[:, :, 0], key[:, :, 1] = np.arange(BANDS), scale[:, None] + later
                    key[:, :, 2:] = rows[:, 2 + SAMPLES * later + places]
                    found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(key.shape[2]), len(rows) * BANDS, [None, pa.py_buffer(key.tobytes())])
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(0).to_numpy(), BANDS)), found.cast(pa.binary())], ["id", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Alike pairs, and with their keys the first and last rows, which have neighbours in other partitions."""
        width, defining = 2 + places.shape[1], 2 + BAND_SYMBOLS
        ids, rows, started = np.zeros(0, np.int64), np.zeros((0, width), np.uint8), 0
        for batch in batches:
            old = len(ids)
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            rows = np.concatenate([rows, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, width)])
            pairs = []
            for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                first = max(old - step, 0)
                one, two = np.arange(first, len(ids) - step), np.arange(first + step, len(ids))
                band = (rows[one, :defining] == rows[two, :defining]).all(1) & (ids[one] != ids[two])
                one, two = one[band], two[band]
                x, y = rows[one, defining:], rows[two, defining:]
                used = (x != ord(PAD)) | (y != ord(PAD))
                alike = ((x == y) & used).sum(1) >= least * used.sum(1)
                pairs.append(np.sort(np.column_stack([ids[one[alike]], ids[two[alike]]]), axis=1))
            found = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.nulls(len(found), pa.binary())], ["a", "b", "key"])
            if started < NEIGHBOURS:
                head = slice(old, old + NEIGHBOURS - started)
                yield edge(ids[head], rows[head])
                started += len(ids[head])
            ids, rows = ids[-NEIGHBOURS:], rows[-NEIGHBOURS:]
        yield edge(ids, rows)

    def edge(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array([r.tobytes() for r in rows], pa.binary())], ["a", "b", "key"])

    schema = "a long, b long, key binary"
    ordered = prints.mapInArrow(keys, "id long, key binary").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = stage(ordered.mapInArrow(compare, schema), "neighbours")
    edges = found.where("key is not null").select(F.col("a").alias("id"), "key").distinct().coalesce(1).sortWithinPartitions("key", "id")
    return found.unionByName(edges.mapInArrow(compare, schema)).where("key is null").select("a", "b")


def in_runs(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id in partitions that each can be read alone.

    Adds ``run``, a range of ids, and ``own``. The document that follows a run's last
    one stands in the run too, with ``own`` false; the first document follows the last.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = int(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size >> 26)
    cuts = np.unique(rows.select(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5], 10 * parts)).first()[0] or []).astype(np.int64)

    def numbers(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy()))

    run_of = F.pandas_udf(numbers, "long")
    heads = sorted((r.run, r.head) for r in rows.select("id", run_of("id").alias("run")).groupBy("run").agg(F.max("id").alias("head")).collect())
    # Below each run come the rows of the next lower one, and below the lowest those of the highest.
    followed_by = {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}

    def runs(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy())
        return pd.Series([[run, followed_by[i] + len(cuts) + 1] if i in followed_by else [run] for run, i in zip(own.tolist(), ids.tolist(), strict=True)])

    placed = rows.withColumn("place", F.explode(F.pandas_udf(runs, "array<long>")("id")))
    placed = placed.select("doc_id", "id", "text", (F.col("place") % (len(cuts) + 1)).alias("run"), (F.col("place") <= len(cuts)).alias("own"))
    return placed.repartition(parts, "run").sortWithinPartitions("run", F.desc("own"), F.desc("id"), "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edited text has its second half replaced by the beginning of the next document,
    in descending order of doc_id; the first one follows the last. Rows without doc_id
    come last; rows that share one are ordered by text. Returns doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def finish() -> pa.RecordBatch:
            edited, pairs = [], []
            for row, (doc_id, text, run, own) in enumerate(held):
                # A run's last row of its own is followed by the first that was added to it.
                if own and row + 1 < len(held) and held[row + 1][2] == run:
                    half, after = len(text) // 2, held[row + 1][1]
                    edited.append(text[:len(text) - half] + after[:half])
                    pairs.append(row)
            prints = fingerprints([h[1] for h in held] + edited)
            whole, changed = prints[:len(held)], prints[len(held):]
            columns = [[held[r][0] for r in pairs], [len(held[r][1]) for r in pairs], edited, [whole[r] for r in pairs], changed, [likeness(whole[r], c) for r, c in zip(pairs, changed, strict=True)], [likeness(whole[r], whole[r + 1]) for r in pairs]]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (ids, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()), strict=True)], ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        size = 0
        for batch in batches:
            ids = batch.schema.field(0).type
            for row in zip(*(column for column in batch.columns), strict=True):
                held.append(tuple(x.as_py() for x in row))
                size += len(held[-1][1])
                if size > BLOCK_CHARS:
                    yield finish()
                    held, size = held[-1:], len(held[-1][1])
        if held:
            yield finish()

    placed = in_runs(docs).select("doc_id", "text", "run", "own")
    return placed.mapInArrow(compare, f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, each compared with an edited text's and a neighbour's."""
    found = compare_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
