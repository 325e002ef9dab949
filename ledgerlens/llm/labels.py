"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; NULL for NULL."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def held_out(doc_id: Column | str, modulus: int) -> Column:
    """Whether a row is kept from learning; false for a row without id."""
    return F.coalesce(remainder(doc_id, modulus) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, modulus: int = 5) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``max_rows`` labelled documents that aren't held out.

    The documents are those with the least id hashes, so the sample is the same in
    every run. Labels that are NULL count as missing; of conflicting ones the more
    frequent holds, and 1 in a tie.
    """
    known = labels.where(F.col(label).isNotNull() & (remainder("doc_id", modulus) != 0))
    chosen = known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "y").toArrow()
    return rows.column("text").to_pylist(), rows.column("y").to_pylist()
