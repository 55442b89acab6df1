"""Physical plans: pruned scans, pushed filters, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from adlens.plans import reports, tags


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def ad_log_read_schema(text: str) -> set[str]:
    for block in text.split("\n\n"):
        if "ad_log.parquet" in block:
            m = re.search(r"ReadSchema: struct<(.*)>", block)
            if m:
                return {f.split(":")[0] for f in m.group(1).split(",")}
    raise AssertionError("no ad_log scan")


def test_report_scan_reads_only_its_columns(spark, sf0001):
    text = plan_text(reports.region_kpi_report(spark, sf0001))
    assert ad_log_read_schema(text) == {
        "provincename", "cityname", "requestmode", "processnode", "iseffective", "isbilling",
        "isbid", "adorderid", "iswin"}
    assert "HashAggregate" in text and "PythonUDF" not in text


def test_tagging_pushes_the_id_filter_and_stays_in_the_jvm(spark, sf0001):
    text = plan_text(tags.user_profiles(spark, sf0001))
    cols = ad_log_read_schema(text)
    assert "sessionid" not in cols and "title" not in cols and "imei" in cols and "keywords" in cols
    assert re.search(r"PushedFilters: \[Or\(", text)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
