"""Secrets in texts, by patterns and by character Markov models. Uses SQL functions only.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
numbers. Two models of neighbouring characters, one of random strings and one of
ordinary identifiers, then judge the other long words by their log-likelihood ratio.
Spans are in code points, the end exclusive.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = "[A-Za-z0-9+/_=-]{8,}"
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Characters are numbered from FIRST; the candidates' characters have numbers below SIZE.
FIRST, SIZE = 43, 80
#: Log-likelihood ratio, in nats, from which a string counts as random.
MARGIN = 15.0


def matches(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Array of (first, kind, last, value) of the pattern's matches.

    ``value`` is the match, or its second group, which must have ``least`` characters.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if least else 0))
    pieces = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,kind:int,last:int,value:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        last = first + F.length(piece["match"])
        span = F.struct(first.alias("first"), F.lit(kind).alias("kind"), last.alias("last"), piece["value"].alias("value"))
        return F.struct(last.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(start["spans"])


def base_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text (empty for NULL) and ``base``, the spans of the three patterns by start and kind."""
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = F.concat(matches(F.col("text"), ASSIGN, 0, 12), matches(F.col("text"), ACCESS, 1), matches(F.col("text"), HEX, 2))
    return text.withColumn("base", F.array_sort(found))


def samples(found: DataFrame) -> DataFrame:
    """Labelled strings: values that the patterns found are random, other words of 8 characters or more are not."""
    secret = found.select(F.explode("base.value").alias("value"), F.lit(True).alias("random"))
    rest = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, pattern, " ")
    return secret.unionByName(found.select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))).alias("value"), F.lit(False).alias("random")))


def code(value: Column, place: Column) -> Column:
    return F.ascii(F.substring(value, place, F.lit(1))) - FIRST


def fit_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, from strings ``value`` labelled ``random``."""
    value = F.regexp_replace("value", "[^A-Za-z0-9+/_=-]", "")
    long = labelled.select("random", value.alias("value")).where(F.length("value") > 1)
    pairs = long.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda k: code(F.col("value"), k) * SIZE + code(F.col("value"), k + 1))).alias("pair"))
    counts = {(r.random, r.pair): r.n for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    rows = {(kind, a): sum(counts.get((kind, a * SIZE + b), 0) for b in range(SIZE)) for kind in (True, False) for a in range(SIZE)}

    def probability(kind: bool, pair: int) -> float:
        return (counts.get((kind, pair), 0) + 0.5) / (rows[kind, pair // SIZE] + 0.5 * SIZE)

    return [log(probability(True, pair) / probability(False, pair)) for pair in range(SIZE * SIZE)]


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """doc_id, ``base`` and ``spans`` (all spans) per row, each an array of (first, kind, last, value).

    ``kind`` is a place in KINDS. ``labelled`` holds strings ``value`` with a truth
    value ``random``; without it, the pattern matches and other words of ``docs`` are
    the samples. A NULL text is an empty one.
    """
    found = base_spans(docs)
    ratios = fit_ratios(samples(found) if labelled is None else labelled)
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, k: total + F.get(table, code(value, k) * SIZE + code(value, k + 1)))

    apart = lambda x: ~F.exists("base", lambda y: (y["first"] < x["last"]) & (x["first"] < y["last"]))
    added = F.filter(matches(F.col("text"), CANDIDATE, 3), lambda x: apart(x) & (ratio(x["value"]) >= MARGIN))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def listed(spans: str) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["first"].cast("string"), x["last"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of secrets in the ``documents`` table."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{KINDS[kind]}") for kind in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
