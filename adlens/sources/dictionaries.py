"""Dictionary inputs: the app mapping file, stop words, the stores.

The app mapping file is tab-separated; field 1 (0-based) is the app name and
field 4 the app id, other fields unused.  Lines of fewer than five fields are
dropped, and when an id repeats the last line of the file wins.  Stop words
are exact strings: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.tables import read_table

APP_ID_FIELD = 4
APP_NAME_FIELD = 1
MIN_APP_FIELDS = 5


def parse_app_catalog(lines: DataFrame, line_col: str = "line",
                      order_col: str = "line_no") -> DataFrame:
    """Parsed catalog lines: (appid, app_name, line_no), every valid line."""
    parts = F.split(F.col(line_col), "\t", -1)
    return (lines
            .select(F.col(order_col).alias("line_no"), parts.alias("_parts"))
            .where(F.size("_parts") >= MIN_APP_FIELDS)
            .select(F.get("_parts", APP_ID_FIELD).alias("appid"),
                    F.get("_parts", APP_NAME_FIELD).alias("app_name"),
                    "line_no"))


def load_app_dict(catalog_lines: DataFrame, line_col: str = "line",
                  order_col: str = "line_no") -> DataFrame:
    """One (appid, app_name) per app id, the latest line winning.

    ``max_by`` on the line number is a partial aggregate, so a catalog of any
    size reduces map-side before its one shuffle.
    """
    return (parse_app_catalog(catalog_lines, line_col, order_col)
            .groupBy("appid")
            .agg(F.max_by("app_name", "line_no").alias("app_name")))


def read_app_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalog lines from text files, numbered in file order.

    The order key is (file, byte offset of the split, row id within the
    split), which increases along each file.
    """
    df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    return df.select("line", F.struct("_file", "_block", "_row").alias("line_no"))


def load_stopwords(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct exact stop words."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def app_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_app_dict(read_table(spark, tables_dir, "app_catalog"))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stopwords(read_table(spark, tables_dir, "stop_words"))
