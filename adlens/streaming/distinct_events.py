"""Passing each logged event on once while the log arrives.

The log is delivered at least once: whole rows may come again, hours or days
later.  The stream remembers a digest of every event no older than the delay
that is allowed, measured from the newest one seen, and forgets the rest, so
its state is as large as that many days of the log, however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.times import parse_time
from adlens.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA
from adlens.streaming.log_stream import stream_path


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of typed log rows from Parquet files under ``path``."""
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def distinct_events(log: DataFrame, max_delay: str = "7 days") -> DataFrame:
    """Rows of the stream ``log`` without copies (rows equal in all columns).

    Events more than ``max_delay`` before the newest one may be dropped, but
    are never passed on twice.  Rows without a valid time have no age and all
    pass.
    """
    # The log's times have no zone; a watermark needs instants, so they are read as UTC.
    at = F.when(parse_time(F.col("requestdate")).isNotNull(), F.concat("requestdate", F.lit("Z")).cast("timestamp"))
    rows = log.withColumn("_at", at)
    dated = (rows.where(F.col("_at").isNotNull()).withWatermark("_at", max_delay)
             .withColumn("_digest", F.sha2(F.to_json(F.struct(*AD_LOG_COLUMNS)), 256))
             .dropDuplicates(["_at", "_digest"]))
    return dated.select(*AD_LOG_COLUMNS).unionByName(rows.where(F.col("_at").isNull()).select(*AD_LOG_COLUMNS))


def start_distinct_events(log: DataFrame, out: str, checkpoint: str, max_delay: str = "7 days") -> StreamingQuery:
    """Write the distinct events of all files there are now to Parquet files under ``out``.

    The file sink lists each batch's files once it is complete, so a restart
    from the same ``checkpoint`` neither loses nor repeats events.
    """
    return (distinct_events(log, max_delay).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
