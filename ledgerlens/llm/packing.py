"""Packing of tokenised documents into training sequences by best-fit decreasing.

Lengths are whole numbers up to the sequence length, so the packing is computed on
their counts, which never take more room than one number per length. A segment tree
over remaining capacities finds the tightest open sequence; documents of equal length
are placed as a run. Each document then looks its place up by its rank among those of
its length. The result is that of best-fit decreasing over all documents at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, compress
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import SPACE, SpanHasher, byte_set, text_blocks, word_spans
from ledgerlens.llm.shared import stage

CAPACITY = 2048
#: Rows of one length that are ranked in one group.
RANK_ROWS = 50_000
#: Memory for the token ids of known words.
CACHED_BYTES = 1 << 25
ASCII_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))


class WordTokens:
    """Token ids of texts for a tokenizer that lower-cases and never joins words across a space.

    Ids of words are kept between texts, by the hash of the word with A-Z lower-cased.
    A full stop or comma after a letter or digit is taken apart, as the tokenizer itself does.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.hasher = Tokenizer.from_str(tokenizer), SpanHasher()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = np.zeros(256, np.uint32)
        for mark in ".,":
            (self.marks[ord(mark)],) = self.encode([mark])[0]
        self.forget()

    def forget(self) -> None:
        """Start without known words: sorted hashes, each one's place, and the places' ranges of ids."""
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add the ids of new words, whose hashes ascend; those of letters only are encoded many at a time."""
        # Some letters turn into a letter and a mark, which the tokenizer parts; a sigma depends on its place.
        plain = np.array([word.isalpha() and (word.isascii() or ("Σ" not in word and normalize("NFC", word.lower()).isalpha())) for word in words])
        letters, others = list(compress(words, plain)), list(compress(words, ~plain))
        found = []
        for low in range(0, len(letters), 256):
            ids = np.array(self.encode([" ".join(letters[low:low + 256])])[0], np.uint32)
            found.append((ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)))
        each = self.encode(others)
        found.append((np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))))
        ids, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
        places = np.empty(len(words), np.int32)
        places[np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))] = np.arange(len(words)) + len(self.known)
        at = np.searchsorted(self.known, hashes)
        self.known, self.places = np.insert(self.known, at, hashes), np.insert(self.places, at, places)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, ids))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a run, and each text's range of them."""
        starts, ends, ranges = word_spans(data, offsets, ~SPACE)
        last = data[ends - 1]
        marked = (ends - starts > 1) & (self.marks[last] > 0) & ASCII_WORD[data[ends - 2]]
        ends = ends - marked
        hashes, first, back = np.unique(self.hasher(data, starts, ends), return_index=True, return_inverse=True)
        if self.known.nbytes + self.places.nbytes + self.starts.nbytes + self.ids.nbytes > CACHED_BYTES:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            self.learn(hashes[new], [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        place = self.places[np.searchsorted(self.known, hashes)][back]
        begin, sizes = self.starts[place], self.starts[place + 1] - self.starts[place] + marked
        stops = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids.take(np.arange(stops[-1]) + np.repeat(begin - stops[:-1], sizes), mode="clip")  # a mark has no id of its own yet
        ids[stops[1:][marked] - 1] = self.marks[last[marked]]
        return ids, stops[ranges]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids of every document's tokens, cut at ``capacity``.

    Id 0 ends each document; a NULL text is an empty one and has this id only. ``ids``
    holds them as unsigned 32-bit numbers, least byte first.
    """
    tokenizer = Path(tokenizer_file).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                rows, starts, lengths, ids = [], [], [], []
                found, ranges = tokens(data, offsets)
                for row, (a, b) in enumerate(zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True)):
                    made = np.append(found[a:b], np.uint32(0)).astype("<u4")
                    for start in range(0, len(made), capacity):
                        piece = made[start:start + capacity]
                        rows.append(first + row)
                        starts.append(start)
                        lengths.append(len(piece))
                        ids.append(piece.tobytes())
                starts = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    chosen = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    return chosen.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


class TightestFit:
    """Segment tree over remaining capacities: which of them have open sequences."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.size
        self.tree[at] = is_open
        while at > 1:
            at //= 2
            self.tree[at] = self.tree[2 * at] or self.tree[2 * at + 1]

    def find(self, length: int) -> int | None:
        """The least remaining capacity of ``length`` or more that an open sequence has."""
        at = length + self.size
        while not self.tree[at]:
            while at & 1:  # the last child: go on to the right of its parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at + (not self.tree[2 * at])
        return at - self.size


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, items per sequence, offset) of best-fit decreasing."""
    tree, opened, plan, used = TightestFit(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first = capacity, used
                many = max(left // (capacity // length), 1)
                used += many
            else:
                first, many = opened[room].pop()
            each = room // length
            full = min(many, left // each)
            if full < many and room != capacity:
                opened[room].append((first + max(full, 1), many - max(full, 1)))
                if not opened[room][-1][1]:
                    opened[room].pop()
            if room != capacity and not opened[room]:
                tree.mark(room, False)
            placed, many = (each, full) if full else (left, 1)
            plan.append((length, rank, first, placed, capacity - room))
            rank, left = rank + placed * many, left - placed * many
            if rest := room - placed * length:
                opened.setdefault(rest, []).append((first, many))
                tree.mark(rest, True)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place items of ``length`` 1 to ``capacity`` in sequences; adds sequence_id and offset.

    Items of one length are ranked in groups of bounded size, however many there are.
    """
    items = stage(items.drop("sequence_id", "offset"), "items")
    groups = items.count() // RANK_ROWS + 1
    keys = [c for c, kind in items.dtypes if kind != "binary"]
    items = stage(items.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("long")), "grouped-items")
    sizes = stage(items.groupBy("length", "_group").agg(F.count("*").alias("_n")), "group-sizes")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    before = sizes.withColumn("_before", F.sum("_n").over(W.partitionBy("length").orderBy("_group")) - F.col("_n")).drop("_n")
    own = F.row_number().over(W.partitionBy("length", "_group").orderBy(*keys)) - 1
    ranked = items.withColumn("_own", own).join(before, ["length", "_group"]).withColumn("_rank", F.col("_own") + F.col("_before")).select(*items.columns[:-1], "_rank")
    place, span = ranked.columns.index("length"), 1 << 48
    order = np.argsort(plan[:, 0] * span + plan[:, 1])
    plan = plan[order]
    firsts = plan[:, 0] * span + plan[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(place).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
            row = plan[np.searchsorted(firsts, length * span + rank, "right") - 1]
            sequence, turn = np.divmod(rank - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(row[:, 2] + sequence), pa.array(row[:, 4] + turn * length)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = type(items.schema)(ranked.schema.fields[:-1]).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Places of all documents' pieces in sequences, with a checksum of their token ids.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR
    names. ``token_pieces`` returns the ids themselves; they join on doc_id and piece.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, file, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
