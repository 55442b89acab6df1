"""Reader of the typed ad log.

The log is read with its fixed schema (no footer inference across files) and
its columns come back in layout order.  A log written partitioned by
province and city stores an empty key as a NULL directory value; the reader
turns NULL keys back into ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA


def read_ad_log(spark: SparkSession, path: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    df = spark.read.schema(AD_LOG_SCHEMA).parquet(path)
    if partition_cols:
        df = df.select(*[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in partition_cols else F.col(c)
            for c in AD_LOG_COLUMNS
        ])
    return df
