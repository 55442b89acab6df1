"""Report jobs: volumes and funnels by region, app, hour and slot type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.operators.ingest import number_repairs
from adlens.plans.inputs import ad_log, ingested_log, log_lines
from adlens.session import materialize, work_path
from adlens.sinks.writers import write_ad_log, write_delimited_report, write_jdbc_report, write_json_report
from adlens.sources.ad_log import read_ad_log
from adlens.sources.dictionaries import app_catalog
from adlens.sources.raw_log import complete_record, ingest_lines, read_raw_log, rejected_lines, split_fields
from adlens.sources.tables import read_table
from adlens.schema import AD_LOG_COLUMNS


def ingest_raw_log(spark: SparkSession, tables_dir: str, files: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Raw log lines -> the 85-column typed log (short lines dropped, bad numbers 0).

    Reads the table ``log_lines``, or plain, bzip2 or gzip text ``files``.
    With ``out`` the log is written there as Parquet, ready as ``ad_log``.
    """
    log = ingest_lines(read_raw_log(spark, files)) if files else ingested_log(spark, tables_dir)
    log = log.select(*AD_LOG_COLUMNS)
    if out is None:
        return log
    write_ad_log(log, out)
    return read_ad_log(spark, out)


def region_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests, ad requests, bids and wins per province and city."""
    return R.region_kpis(ad_log(spark, tables_dir))


def region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.region_funnel(ad_log(spark, tables_dir))


def app_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.app_funnel(ad_log(spark, tables_dir))


def app_funnel_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per app name with blank names filled from the app store."""
    return R.app_funnel_resolved(ad_log(spark, tables_dir), read_table(spark, tables_dir, "app_store"))


def province_app_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.province_app_funnel(ad_log(spark, tables_dir))


def hourly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_funnel(ad_log(spark, tables_dir))


def slot_type_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.slot_type_funnel(ad_log(spark, tables_dir))


def win_spend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.win_spend_by_region(ad_log(spark, tables_dir))


def top_apps_per_province(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_apps_per_province(ad_log(spark, tables_dir), k)


def region_count_report_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Events per province and city, written as one JSON-lines file."""
    counts = materialize(R.region_counts(ad_log(spark, tables_dir)))
    write_json_report(counts, out or work_path(spark, "region_count_report_json"))
    return counts


def region_count_report_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                             table: str = "rpt_pc_count",
                             properties: dict[str, str] | None = None) -> DataFrame:
    """Events per province and city; overwrites ``table`` at ``url`` when one is given."""
    counts = R.region_counts(ad_log(spark, tables_dir))
    if url:
        counts = materialize(counts)
        write_jdbc_report(counts, url, table, properties)
    return counts


def region_count_report_raw(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Events per province and city straight from raw lines, as 'province,city,ct' text."""
    counts = materialize(R.region_counts(ingested_log(spark, tables_dir)))
    write_delimited_report(counts, out or work_path(spark, "region_count_report_raw"))
    return counts


def region_funnel_report_raw(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Funnel per province and city from raw lines, written as seven doubles per row."""
    result = materialize(R.region_funnel(ingested_log(spark, tables_dir)))
    write_delimited_report(R.vector_layout(result, ["provincename", "cityname"]),
                           out or work_path(spark, "region_funnel_report_raw"))
    return result


def app_funnel_report_raw(spark: SparkSession, tables_dir: str, out: str | None = None,
                          fill_names: bool = False, missing: str = "unknow") -> DataFrame:
    """Funnel per raw app name from raw lines, with the app mapping file loaded.

    By default names are reported exactly as logged and the dictionary renames
    nothing.  With ``fill_names`` a blank name takes the dictionary name of its
    app id, or ``missing`` for an unknown id.
    """
    names = materialize(app_catalog(spark, tables_dir))  # an unreadable file stops the run before the report
    lines = ingested_log(spark, tables_dir)
    if fill_names:
        per_app = R.app_funnel_resolved(lines, names, missing)
    else:
        per_app = R.app_funnel(lines)
    result = materialize(per_app)
    write_delimited_report(R.vector_layout(result, ["appname"]),
                           out or work_path(spark, "app_funnel_report_raw"))
    return result


def app_funnel_report_store(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Funnel per app name from raw lines, blank names filled from the app store."""
    result = materialize(R.app_funnel_resolved(ingested_log(spark, tables_dir),
                                               read_table(spark, tables_dir, "app_store")))
    write_delimited_report(R.vector_layout(result, ["appname"]),
                           out or work_path(spark, "app_funnel_report_store"))
    return result


def raw_log_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per raw file: lines dropped for having fewer than 85 fields.

    The rejected lines themselves are kept apart as Parquet for inspection.
    """
    lines = log_lines(spark, tables_dir)
    rejected = rejected_lines(lines)
    rejected.write.mode("overwrite").parquet(out or work_path(spark, "raw_log_rejects"))
    short = ~complete_record()
    return (split_fields(lines).groupBy("source_file")
            .agg(F.count_if(short).alias("rejected_lines"), F.count(F.lit(1)).alias("total_lines"),
                 F.min(F.when(short, F.col("line_no"))).alias("first_rejected_line"))
            .where("rejected_lines > 0"))


def region_report_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per province and city in the raw lines and in the typed log, to
    catch drift between the two."""
    side = lambda log, name: log.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("provincename", "cityname")],
                                        *[F.lit(int(n == name)).alias(n) for n in ("raw_ct", "typed_ct")])
    both = side(ingested_log(spark, tables_dir), "raw_ct").unionByName(side(ad_log(spark, tables_dir), "typed_ct"))
    counts = both.groupBy("provincename", "cityname").agg(F.sum("raw_ct").alias("raw_ct"), F.sum("typed_ct").alias("typed_ct"))
    return counts.withColumn("difference", F.col("typed_ct") - F.col("raw_ct"))


def sql_over_log(spark: SparkSession, tables_dir: str,
                 sql: str = "SELECT provincename, cityname, count(*) AS ct "
                            "FROM log GROUP BY provincename, cityname") -> DataFrame:
    """Expose the typed log as the view ``log`` and run ``sql`` over it."""
    ad_log(spark, tables_dir).createOrReplaceTempView("log")
    return spark.sql(sql)



def ingest_number_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric log column: raw values that were empty or unparsable (so became 0)."""
    return number_repairs(log_lines(spark, tables_dir))
