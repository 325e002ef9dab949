"""Streaming jobs with checkpointed, restartable progress.

* ``score_new_loans``: loans arrive as Parquet files; the anchor score's
  scaling is fitted on train once, before the stream starts, so a loan's score
  never depends on which other loans arrived. Each micro-batch is written to a
  sink keyed by id; a replayed batch is anti-joined against the sink, so a
  restart neither loses nor repeats a loan.
* ``monitor_scores``: the score feed is de-duplicated across the whole stream
  (state keyed by loan id, whose copies are identical) and counted per
  calendar day and split. There is no watermark, so a late row still counts
  in its own day; the small per-day aggregate state is kept in complete mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clean
from ..operators import amortization as am
from ..operators.scaling import ScalingState
from ..plans.features import amort_score_column, shortfall_state
from ..sources.sinks import path_exists


#: A micro-batch takes files up to this size together: its fixed cost, state commits above all, is then paid per size.
BATCH_BYTES = 1 << 28


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Stream a Parquet folder, or one Parquet file (read as its folder filtered to that name).

    A micro-batch reads ``max_files`` files, or ``BATCH_BYTES`` of them if no number is given.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def utc_day(column: str) -> Column:
    """Calendar date in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def _sink_ids(spark: SparkSession, sink: str) -> DataFrame | None:
    # With the schema given, a sink that holds no finished file yet (a first write was cut off) reads as empty.
    return spark.read.schema("id long").parquet(sink) if path_exists(spark, sink) else None


def _saved_state(spark: SparkSession, data_dir: str, path: str) -> ScalingState:
    """The stream's scaling state: fitted at its first start, reloaded at later ones."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        # Appending is safe after a cut-off write: the rows are keyed by column.
        shortfall_state(spark, data_dir).to_frame(spark).coalesce(1).write.mode("append").parquet(path)
    return ScalingState.load(spark, path, sentinels={})


def score_new_loans(spark: SparkSession, data_dir: str, test_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``test_dir`` through the anchor score into ``out_dir/scores``."""
    state = _saved_state(spark, data_dir, f"{out_dir}/scaling_state")
    schema = spark.read.parquet(test_dir).schema
    sink = f"{out_dir}/scores"
    stream = _file_stream(spark, test_dir, schema, max_files_per_trigger)
    scored = am.with_shortfall(stream.withColumn("split", F.lit("test")), ("id",))
    scored = scored.select("id", amort_score_column(state).alias("amort_score"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["id"])
        seen = _sink_ids(batch.sparkSession, sink)
        if seen is not None:
            # The sink grows without bound, so its ids must not be broadcast.
            fresh = fresh.join(seen.hint("merge"), "id", "left_anti")
        fresh.write.mode("append").parquet(sink)

    query = (scored.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


def monitor_scores(spark: SparkSession, feed_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily rows, mean anchor score and missing anchor scores per split, from the score feed stream."""
    schema = spark.read.parquet(feed_dir).schema
    sink = f"{out_dir}/daily"
    stream = _file_stream(spark, feed_dir, schema, max_files_per_trigger)
    amort = clean("amort")
    daily = (stream.dropDuplicates(["loan_id"])
             .groupBy(utc_day("scored_at").alias("day"), "split")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum(amort).alias("_sum"),
                  F.count(amort).alias("_n"), F.count_if(amort.isNull()).alias("amort_missing")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (daily.writeStream.outputMode("complete").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    out = spark.read.parquet(sink)
    return out.select("day", "split", F.col("rows").cast("long"),
                      F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("amort_mean"),
                      F.col("amort_missing").cast("long"))
