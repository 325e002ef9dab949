"""Whole jobs that write their results below the session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import ingest


def ingest_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and write the loan table partitioned by split."""
    return ingest.ingest_loans(spark, data_dir, out_dir or work_dir(spark, "ingest_loans"))


def score_new_loans_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test loans read as a stream; run twice on one checkpoint to show a clean resume."""
    from ..streaming.jobs import score_new_loans
    out_dir = out_dir or work_dir(spark, "score_new_loans_stream")
    test_dir = f"{data_dir.rstrip('/')}/loans_test.parquet"
    score_new_loans(spark, data_dir, test_dir, out_dir)
    return score_new_loans(spark, data_dir, test_dir, out_dir)


def score_monitor_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily monitor of the score feed read as a stream; resumed once from its checkpoint."""
    from ..streaming.jobs import monitor_scores
    out_dir = out_dir or work_dir(spark, "score_monitor_stream")
    feed = f"{data_dir.rstrip('/')}/detector_scores.parquet"
    monitor_scores(spark, feed, out_dir)
    return monitor_scores(spark, feed, out_dir)
