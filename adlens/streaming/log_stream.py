"""Running reports over raw log files as they arrive.

Raw lines stream in as files (hourly files in production).  Each micro-batch
is parsed by the same expressions as the batch ingest, and a streaming
aggregation keeps the running totals in Spark's state store.  Progress and
state live in the query's checkpoint folder, so a stopped query resumes
without losing or repeating lines.

Output is an upsert log: every micro-batch writes only the keys it changed
into ``<out>/batch=<id>``, overwriting that folder, so a batch replayed after
a failure rewrites the same files.  :func:`latest_state` reads the current
totals as the newest version of each key.  No watermark is set: late lines
still update the hour (or region, or user) they belong to.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators import reports as R
from adlens.functions.funnel import bid
from adlens.operators import tags as TG
from adlens.schema import RAW_LINE_SCHEMA
from adlens.session import materialize
from adlens.sources.raw_log import ingest_lines

BATCH_COL = "batch"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (source_file, line_no, value) rows from Parquet files under
    ``path`` (a folder, a glob, or a single file)."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """The file source treats a plain path as a folder; a single file is
    given as a one-file glob (its last character in brackets) instead."""
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (source_file, value) lines from plain or compressed text files."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("source_file"), "value")


def typed_stream(lines: DataFrame) -> DataFrame:
    """Typed log rows of a line stream (short lines dropped, bad numbers 0)."""
    return ingest_lines(lines)


def _upsert_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
              .write.mode("overwrite").parquet(os.path.join(out, f"{BATCH_COL}={batch_id}")))
    return write


def start_upserts(aggregated: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start the aggregation with the upsert-log sink."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_writer(out)))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_state(spark: SparkSession, out: str, keys: list[str], values: list[str],
                 base: str | None = None, base_batch: int | None = None) -> DataFrame:
    """Current totals: the newest version of each key in the upsert log.

    With a compacted ``base`` (see :func:`compact_upserts`) only the batches
    after ``base_batch`` are read from the log; the ``batch`` partition
    column prunes the older folders.
    """
    log = spark.read.parquet(out)
    if base is not None:
        log = spark.read.parquet(base).unionByName(log.where(F.col(BATCH_COL) > F.lit(base_batch)))
    newest = log.groupBy(*[F.col(k) for k in keys]).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), BATCH_COL).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_upserts(spark: SparkSession, out: str, keys: list[str], values: list[str], target: str,
                    base: str | None = None, base_batch: int | None = None) -> int:
    """Write the current totals to ``target`` as one batch folder; return its batch id.

    Readers then pass ``base=target, base_batch=<returned id>`` to
    :func:`latest_state` and read only newer batches of the log.  Nothing is
    deleted: old batch folders stay until an operator removes them.
    """
    log = spark.read.parquet(out)
    newest = log.agg(F.max(BATCH_COL)).first()[0]
    if newest is None:
        raise ValueError(f"empty upsert log: {out}")
    state = latest_state(spark, out, keys, values, base, base_batch)
    state = state.withColumn(BATCH_COL, F.lit(newest).cast("long"))
    state.write.mode("errorifexists").partitionBy(BATCH_COL).parquet(target)
    return int(newest)


# Aggregations: typed stream -> (keys, values) -------------------------------------------------

def region_counts(typed: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    return R.region_counts(typed), ["provincename", "cityname"], ["ct"]


def region_funnel(typed: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    return R.region_funnel(typed), ["provincename", "cityname"], list(R.FUNNEL)


def app_funnel(typed: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    return R.app_funnel(typed), ["appname"], list(R.FUNNEL)


def hourly_volume(typed: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    agg = typed.groupBy(R.request_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(bid()).alias("bids"))
    return agg, ["hour"], ["events", "bids"]


def device_first_seen(typed: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    d = F.col("requestdate")
    well_formed = d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    agg = (TG.events_with_ids(typed)
           .groupBy("user_id")
           .agg(F.min(F.when(well_formed, d)).alias("first_seen"), F.count(F.lit(1)).alias("events")))
    return agg, ["user_id"], ["first_seen", "events"]


def user_profiles(stop_words: DataFrame, app_dict: DataFrame, district_cells: DataFrame,
                  families=TG.ALL_FAMILIES):
    """Aggregation factory: running user profiles from a typed stream.

    The dictionaries are written out once per run and joined to each event of
    every micro-batch (a stream-static join), then tags are summed in state.
    """
    lookups = TG.lookup_table(stop_words, app_dict, district_cells)

    def build(typed: DataFrame):
        rows = TG.event_entry_rows(typed, families)
        tagged = TG.resolve_entries(rows, lookups)
        agg = tagged.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
        return agg, ["user_id", "tag"], ["weight"]
    return build


def run_stream(spark: SparkSession, lines: DataFrame,
               aggregation: Callable[[DataFrame], tuple[DataFrame, list[str], list[str]]],
               out: str, checkpoint: str) -> DataFrame:
    """Run ``aggregation`` over all lines available now and return the final totals."""
    agg, keys, values = aggregation(typed_stream(lines))
    query = start_upserts(agg, out, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_state(spark, out, keys, values)


