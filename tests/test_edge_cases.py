"""Inputs that once gave wrong rows, and jobs that start from raw files."""

from __future__ import annotations

import bz2
import os
from adlens.operators import identity as I
from adlens.operators.models import win_probability
from adlens.operators.reports import region_counts
from adlens.plans import reports
from tests.test_ingest_reports import line, typed_rows


def test_excluding_a_primary_id_keeps_the_others(spark):
    log = typed_rows(spark, [dict(imei="0", mac="m1", idfa="f1"), dict(imei="0", mac="m2")])
    ids = I.events_with_ids(log).select("ids").first()["ids"]
    out = spark.createDataFrame([(ids[0],)], "id string")
    edges = {(r.src, r.dst) for r in I.identity_edges(log, out).collect()}
    assert {d for _, d in edges} == {"MC:M1", "MC:M2", ids[2] if ids[1] == "MC:M1" else ids[1]}
    persons = {r.id: r.person_id for r in I.identity_components(log, out).collect()}
    assert persons[ids[0]] == ids[0] and persons["MC:M1"] != persons["MC:M2"]


def test_hub_ids(spark):
    log = typed_rows(spark, [dict(imei=f"i{k}", mac="shared") for k in range(40)] + [dict(imei="i0", mac="shared")])
    assert [tuple(r) for r in I.hub_ids(log).collect()] == [("MC:SHARED", 40, 40, 41)]


def test_win_model_survives_shifted_codes(spark):
    rows = [dict(sessionid=f"s{i}", isbid=1, bidprice=i % 7, bidfloor=3, iswin=int(i % 7 > 3),
                 adspacetype=[1, 2, -1, 2_000_000_000][i % 4], client=i % 3) for i in range(80)]
    assert win_probability(typed_rows(spark, rows)).count() == 16


def test_compressed_file_to_log_to_report(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw.bz2")
    with bz2.open(raw, "wt") as f:
        f.write("\n".join([line(provincename="P", cityname="C"), "short,line", line(provincename="P", cityname="C")]))
    log = reports.ingest_raw_log(spark, "", files=raw, out=os.path.join(scratch_dir, "ad_log.parquet"))
    assert [tuple(r) for r in region_counts(log).collect()] == [("P", "C", 2)]
    funnel = reports.region_funnel(spark, scratch_dir).collect()
    assert [(r.provincename, r.cityname) for r in funnel] == [("P", "C")]


def test_reports_write_what_they_return(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "rejects")
    result = reports.raw_log_rejects(spark, sf0001, out).collect()
    assert sum(r.rejected_lines for r in result) == spark.read.parquet(out).count() > 0
    out = os.path.join(scratch_dir, "counts")
    result = reports.region_count_report_raw(spark, sf0001, out).collect()
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(f"{r.provincename},{r.cityname},{r.ct}" for r in result)


def test_region_consistency(spark, sf0001):
    rows = reports.region_report_consistency(spark, sf0001).collect()
    assert sum(r.typed_ct for r in rows) == spark.read.parquet(os.path.join(sf0001, "ad_log.parquet")).count()
    assert all(r.difference == r.typed_ct - r.raw_ct for r in rows)
