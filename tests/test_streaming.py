"""Incremental refreshes over landed raw files: late files, empty runs, restarts, scoring."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from countyrisk.operators.cleaning import clean_outage_lines
from countyrisk.operators.rollup import county_day_rollup
from countyrisk.streaming import pipeline
from countyrisk.streaming.refresh import refresh


def _rows(df: DataFrame, drop=("processing_time",)) -> list:
    keep = [c for c in df.columns if c not in drop]
    out = []
    for r in df.select(*keep).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def _paths(tmp_path) -> pipeline.PipelinePaths:
    landing = str(tmp_path / "landing")
    return pipeline.PipelinePaths(landing, f"{landing}/raw/outages", f"{landing}/raw/provider_feed", str(tmp_path / "wh"))


HEADER = "fips_code,county,state,sum,run_start_time"


def _land(root: str, rel: str, lines: list[str], header: str = HEADER) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


def test_incremental_deliveries_revise_days(spark, tmp_path):
    paths = _paths(tmp_path)
    landing = paths.landing_root

    def batch_now() -> list:
        lines = spark.read.options(header="true").csv(f"{landing}/raw/outages", recursiveFileLookup=True)
        lines = lines.withColumn("source_file", F.lit("x"))
        return _rows(county_day_rollup(clean_outage_lines(lines)))

    _land(landing, "raw/outages/2024/a.csv", [
        "01001,Autauga,Alabama,100,2024-01-01 00:15:00",
        "01001,Autauga,Alabama,4000,2024-01-02 00:15:00",
        "01001,Autauga,Alabama,6000,2024-01-03 00:15:00",
    ])
    first = _rows(refresh(spark, paths))
    assert first == batch_now()
    flag = {r[0]: r[-1] for r in first}
    assert flag[dt.date(2024, 1, 1)] == 0

    again = _rows(refresh(spark, paths))
    assert again == first

    _land(landing, "raw/outages/2024/late.csv", ["01001,Autauga,Alabama,9000,2024-01-01 12:00:00"])
    third = _rows(refresh(spark, paths))
    assert third == batch_now()
    flag = {r[0]: r[-1] for r in third}
    assert flag[dt.date(2024, 1, 1)] == 1

    _land(landing, "raw/outages/2021/old.csv", ["01001,Autauga,Alabama,10,3/7/2021 4:15"])
    fourth = _rows(refresh(spark, paths))
    assert fourth == batch_now()
    assert len(fourth) == 4

    summary = spark.read.parquet(paths.state_summary).first()
    assert summary["county_day_records"] == 4


def test_restart_after_partial_run(spark, tmp_path):
    paths = _paths(tmp_path)
    landing = paths.landing_root
    _land(landing, "raw/outages/2024/a.csv", ["01001,Autauga,Alabama,100,2024-01-01 00:15:00"])
    pipeline.ensure_folders(spark, paths)
    pipeline.ingest_raw_outages(spark, paths)
    _land(landing, "raw/outages/2024/b.csv", ["01001,Autauga,Alabama,7000,2024-01-01 00:30:00"])
    out = _rows(refresh(spark, paths))
    assert len(out) == 1
    row = out[0]
    assert row[4] == 2 and row[6] == 7000 and row[-1] == 1
    assert pipeline.read_bronze(spark, paths).count() == 2


def test_utility_files_name_their_own_columns(spark, tmp_path):
    paths = _paths(tmp_path)
    _land(paths.landing_root, "raw/provider_feed/a.csv", [
        '01001,Autauga,Alabama,"1,234",2024-01-01 00:15:00,32.5,North',
        "01001,Autauga,Alabama,,2024-01-01 00:30:00,,",
    ], "FIPS,county_name,State,customers_out_count,timestamp,lat,provider")
    _land(paths.landing_root, "raw/provider_feed/b.csv", [
        "South,Alabama,2024-01-02 00:15:00,Autauga,7000,9,01001",
    ], "Utility,STATE,Run Start Time,County,outage_count,sum,county_fips")
    _land(paths.landing_root, "raw/provider_feed/unusable.csv", ["Alabama,5"], "State,outage_count")
    assert refresh(spark, paths).count() == 2
    _land(paths.landing_root, "raw/provider_feed/c.csv", ["2024-01-03 00:15:00,1,Alabama,Autauga"], "date,customers_out,state,county")
    refresh(spark, paths)
    assert refresh(spark, paths).count() == 2
    rows = pipeline.read_cleaned(spark, paths.silver_provider).orderBy("event_timestamp").collect()
    assert [(r["fips_code"], r["customers_out"], r["latitude"], r["utility"], r["source_file"]) for r in rows] == [
        ("01001", 1234, 32.5, "North", "raw/provider_feed/a.csv"),
        ("01001", None, None, None, "raw/provider_feed/a.csv"),
        ("01001", 7000, None, "South", "raw/provider_feed/b.csv"),
        (None, 1, None, None, "raw/provider_feed/c.csv"),
    ]
