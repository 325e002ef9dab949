"""Interpolated modified Kneser-Ney bigram model, counted in Spark.

Tasks count the word pairs of their own texts, and pairs meet in shards of their hash.
The model is a set of sorted hash arrays in the shared folder: pairs seen once (keys
only), other pairs with their counts, and words with what both orders need. Workers
map the arrays to score texts, so the model may outgrow their memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import BASE, SPACE, SpanHasher, mix, text_blocks, word_spans
from ledgerlens.llm.labels import held_out
from ledgerlens.llm.shared import HashArrays, array_folder, save_array, shard_bits, shard_of, stage

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Words whose pairs are counted or scored at once, and pairs that a task merges before it hands them on.
WORDS, MERGED_PAIRS = 1 << 18, 1 << 20
#: Training text per shard of pairs.
SHARD_BYTES = 1 << 25
#: Texts that show which words are so frequent that their pairs are spread over all shards.
HOT_TEXTS, HOT_WORDS = 500, 1000
STATS = ("continued", "count", "once", "twice", "thrice", "four", "more")


def token_pairs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the token before each token and of the token itself, and each text's range; END closes a text."""
    starts, ends, ranges = word_spans(data, offsets, ~SPACE)
    ranges = ranges + np.arange(len(ranges))
    tokens = np.full(ranges[-1], END)
    inner = np.ones(len(tokens), bool)
    inner[ranges[1:] - 1] = False
    tokens[inner] = hasher(data, starts, ends)
    before = np.concatenate(([START], tokens[:-1]))
    before[ranges[:-1]] = START
    return before, tokens, ranges


def pair_keys(before: np.ndarray, tokens: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """A pair's hash. Its leading 16 bits are those of the first word, unless that is a hot one."""
    own = mix(before * np.uint64(BASE) + tokens)
    route = np.where(np.isin(before, hot), mix(own), before)
    return (route & np.uint64(0xFFFF << 48)) | (own >> np.uint64(16))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What counts of 1, 2 and 3 or more give up, from how many items have counts 1 to 4."""
    n = np.maximum(counts.astype(float), 1e-9)
    share = n[0] / (n[0] + 2 * n[1])
    found = np.array([k + 1 - (k + 2) * share * n[k + 1] / n[k] for k in range(3)])
    usual = np.array([0.5, 1.0, 1.5])  # where the counts are too few to tell
    return np.where((counts[:3] > 0) & (counts[1:] > 0) & (found > 0), np.minimum(found, np.arange(1, 4)), usual)


class LanguageModel:
    """Counts training texts and scores others."""

    def __init__(self, train: DataFrame) -> None:
        spark = train.sparkSession
        texts = train.select(F.col("text").cast("string").alias("text"))
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.bits = shard_bits(size, SHARD_BYTES)
        self.hot = self._hot_words(texts)
        self.pairs = array_folder(spark, "word-pairs")
        words = stage(self._count(texts).groupBy("word").agg(*(F.sum(x).alias(x) for x in STATS)), "words")
        self._publish(spark, words)

    @staticmethod
    def _hot_words(texts: DataFrame) -> np.ndarray:
        """Some of the most frequent words; which ones only affects how even the shards are."""
        hasher, found = SpanHasher(), [np.array([START])]
        for _, data, offsets in text_blocks(texts.where("text is not null").select(F.substring("text", 1, 2000)).limit(HOT_TEXTS).toArrow().column(0).combine_chunks()):
            found.append(token_pairs(data, offsets, hasher)[1])
        words, counts = np.unique(np.concatenate(found), return_counts=True)
        return np.sort(np.append(words[np.argsort(-counts, kind="stable")[:HOT_WORDS]], START))

    def _count(self, texts: DataFrame) -> DataFrame:
        """Write the pairs' arrays; return partial statistics of words."""
        hot, bits, folder = self.hot, self.bits, self.pairs

        def merged(keys: np.ndarray, before: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            sums = np.add.reduceat(counts[order], first) if len(first) else counts
            order = order[first]
            return keys[first], before[order], tokens[order], sums.astype(np.uint32)

        def by_shard(keys: np.ndarray, before: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            shards = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
            cuts = np.searchsorted(shards, np.arange((1 << bits) + 1))
            rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            # A word's pairs lie together but for the hot ones; its hash is written once for each run.
            turns = [np.flatnonzero(np.append(True, before[a + 1:b] != before[a:b - 1])) for _, a, b in rows]
            arrays = [[before[a + t].tobytes() for (_, a, _), t in zip(rows, turns, strict=True)], [t.astype(np.uint32).tobytes() for t in turns], [tokens[a:b].tobytes() for _, a, b in rows], [counts[a:b].tobytes() for _, a, b in rows]]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), *(pa.array(x, pa.binary()) for x in arrays)], ["shard", "before", "turns", "tokens", "counts"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, held, size = SpanHasher(), [], 0
            for batch in batches:
                for _, data, offsets in text_blocks(batch.column(0)):
                    before, tokens, _ = token_pairs(data, offsets, hasher)
                    for low in range(0, len(tokens), WORDS):
                        one, two = before[low:low + WORDS], tokens[low:low + WORDS]
                        held.append(merged(pair_keys(one, two, hot), one, two, np.ones(len(one), np.uint32)))
                        size += len(held[-1][0])
                        if size > MERGED_PAIRS:
                            yield by_shard(*merged(*(np.concatenate(x) for x in zip(*held, strict=True))))
                            held, size = [], 0
            if held:
                yield by_shard(*merged(*(np.concatenate(x) for x in zip(*held, strict=True))))

        def merge(group: pa.Table) -> pa.Table:
            parts = []
            for row in group.select(["before", "turns", "tokens", "counts"]).to_batches():
                for first, turns, tokens, counts in zip(*(column.to_pylist() for column in row.columns), strict=True):
                    tokens, turns = np.frombuffer(tokens, np.uint64), np.frombuffer(turns, np.uint32)
                    parts.append((np.repeat(np.frombuffer(first, np.uint64), np.diff(np.append(turns, len(tokens)))), tokens, np.frombuffer(counts, np.uint32)))
            before, tokens, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            keys, before, tokens, counts = merged(pair_keys(before, tokens, hot), before, tokens, counts)
            number, single = group.column("shard")[0].as_py(), counts == 1
            save_array(folder, f"once-{number}", keys[single])
            save_array(folder, f"count-{number}", counts[~single])
            save_array(folder, f"key-{number}", keys[~single])
            words, back = np.unique(np.concatenate((tokens, before)), return_inverse=True)
            as_next, as_context = back[:len(tokens)], back[len(tokens):]
            columns = [np.bincount(as_next, minlength=len(words)), np.bincount(as_next, counts, len(words))]
            columns += [np.bincount(as_context[counts == k], minlength=len(words)) for k in (1, 2, 3, 4)] + [np.bincount(as_context[counts > 2], minlength=len(words))]
            return pa.table([pa.array(words.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in columns)], names=["word", *STATS])

        pairs = texts.mapInArrow(count, "shard int, before binary, turns binary, tokens binary, counts binary")
        return pairs.groupBy("shard").applyInArrow(merge, "word long, " + ", ".join(f"{x} long" for x in STATS))

    def _publish(self, spark: SparkSession, words: DataFrame) -> None:
        """Fix the discounts and write the words' arrays."""
        known = F.col("count") > 0  # START is a context only
        sums = words.agg(F.count(F.when(known, 1)), F.sum("count"), F.sum("continued"), *(F.sum(x) for x in STATS[2:6]), *(F.count(F.when(F.col("continued") == k, 1)) for k in (1, 2, 3, 4)), F.count(F.when(F.col("continued") > 2, 1))).first()
        self.kinds, self.tokens, distinct, *counts = (int(x or 0) for x in sums)
        pair, single = discounts(np.array(counts[:4])), discounts(np.array(counts[4:8]))
        spare = single @ np.array([counts[4], counts[5], counts[8]]) / distinct if distinct else 1.0
        self.discounts, self.unknown = pair, spare / (self.kinds + 1)
        folder, bits, unknown = array_folder(spark, "words"), shard_bits(words.count()), self.unknown

        def write(group: pa.Table) -> pa.Table:
            column = lambda name: group.column(name).to_numpy()
            continued, total = column("continued"), column("once") + column("twice") + column("more")
            followed = np.maximum(column("followed"), 1)
            low = np.where(continued > 0, (continued - single[np.clip(continued, 1, 3) - 1]) / max(distinct, 1) + unknown, 0)
            left = np.where(total > 0, (column("once") * pair[0] + column("twice") * pair[1] + column("more") * pair[2]) / followed, 1)
            HashArrays.save_shard(folder, group.column("shard")[0].as_py(), column("word").view(np.uint64), count=column("count"), followed=followed, low=low.astype(np.float32), left=left.astype(np.float32))
            return pa.table({"n": pa.array([group.num_rows], pa.int64())})

        # Every token but END is followed by one; START is followed once in each text, as often as END occurs.
        ends = words.where(F.col("word") == int(END)).agg(F.sum("count")).first()[0] or 0
        followed = F.when(F.col("word") == int(START), F.lit(ends)).otherwise(F.col("count"))
        words.withColumn("followed", followed).withColumn("shard", shard_of(F.col("word"), bits)).groupBy("shard").applyInArrow(write, "n long").agg(F.sum("n")).collect()
        self.words = HashArrays(folder, bits, ("count", "followed", "low", "left"))

    def scorer(self):
        """A function from a run of texts to their n_tokens, n_known, base_score and score."""
        hot, discount, unknown, n, v = self.hot, self.discounts, self.unknown, self.tokens, self.kinds
        words, once, more = self.words, HashArrays(self.pairs, self.bits, ("once",), "once"), HashArrays(self.pairs, self.bits, ("count",))
        hasher = SpanHasher()

        def values(before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Whether each token is known, and its log10 probability in the word model and in this one."""
            kinds, back = np.unique(np.concatenate((tokens, before)), return_inverse=True)
            count, followed, low, left = (x[back] for x in words.lookup(kinds))
            own, context = slice(len(tokens)), slice(len(tokens), None)
            keys = pair_keys(before, tokens, hot)
            pair, = more.lookup(keys)
            pair[pair == 0] = once.contains(keys[pair == 0])
            lower = np.where(count[own] > 0, low[own], unknown)
            higher = np.where(pair > 0, pair - discount[np.clip(pair, 1, 3).astype(int) - 1], 0) / np.maximum(followed[context], 1)
            p = np.log10(np.where(followed[context] > 0, higher + left[context] * lower, lower))
            return count[own] > 0, np.log10((count[own] + 0.1) / (n + 0.1 * (v + 1))), p

        def score(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
            before, tokens, ranges = token_pairs(data, offsets, hasher)
            known, base, own = np.empty(len(tokens), np.int64), np.empty(len(tokens)), np.empty(len(tokens))
            for low in range(0, len(tokens), WORDS):
                part = slice(low, low + WORDS)
                known[part], base[part], own[part] = values(before[part], tokens[part])
            return np.diff(ranges), *(np.add.reduceat(x, ranges[:-1]) for x in (known, base, own))
        return score

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity per row.

        ``score`` is the log10 probability of the whole text, ``base_score`` that of a
        smoothed word model. A NULL text is an empty one: its end is its only token.
        """
        model, total = self, self.tokens

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = model.scorer()
            for batch in batches:
                for first, data, offsets in text_blocks(batch.column(2)):
                    size, known, base, own = score(data, offsets)
                    part = batch.slice(first, len(size))
                    yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(size), pa.array(known), pa.array(np.full(len(size), total)), pa.array(base), pa.array(own), pa.array(10 ** np.minimum(-own / size, 300))], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

        chosen = docs.select("doc_id", held_out("doc_id", 10).alias("held_out"), F.col("text").cast("string").alias("text"))
        return chosen.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the ``documents`` table by a model of the nine tenths that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return LanguageModel(docs.where(~held_out("doc_id", 10))).score(docs)
