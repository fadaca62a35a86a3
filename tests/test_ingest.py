"""Raw CSV ingest: declared schema, rescued text, lineage, header checks."""

from __future__ import annotations

import os

import pytest

from countyrisk.schema import RAW_OUTAGE_SCHEMA
from countyrisk.sources.ingest import bronze_rows, csv_text_batch


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_lines_keep_text_and_rescue_counts(spark, scratch):
    _write(
        f"{scratch}/raw/outages/2024/a.csv",
        [
            "fips_code,county,state,sum,run_start_time",
            '01001,Autauga,Alabama,100,2024-01-01 00:15:00',
            '01001,Autauga,Alabama,"1,200",2024-01-01 00:30:00',
            '"01001","","Alabama"," 12 ",',
            "01001,Autauga,Alabama",
            "01002,Baldwin,Alabama,7,2024-01-01 00:45:00,extra",
        ],
    )
    names = [f.name for f in RAW_OUTAGE_SCHEMA.fields]
    raw = csv_text_batch(spark, f"{scratch}/raw", names, keep_malformed=True)
    rows = bronze_rows(raw, RAW_OUTAGE_SCHEMA, scratch).collect()
    extra = [r for r in rows if r["fips_code"] == "01002"]
    assert len(extra) == 1 and extra[0]["sum"] == 7 and "extra" in extra[0]["_rescued_data"]
    by_time = {r["run_start_time"]: r for r in rows}
    assert by_time["2024-01-01 00:15:00"]["sum"] == 100
    assert by_time["2024-01-01 00:15:00"]["_rescued_data"] is None
    assert by_time["2024-01-01 00:15:00"]["fips_code"] == "01001"
    assert by_time["2024-01-01 00:30:00"]["sum"] is None
    assert "1,200" in by_time["2024-01-01 00:30:00"]["_rescued_data"]
    quoted = [r for r in rows if r["county"] == ""]
    assert len(quoted) == 1 and quoted[0]["run_start_time"] is None and " 12 " in quoted[0]["_rescued_data"]
    short = [r for r in rows if r["county"] == "Autauga" and r["run_start_time"] is None]
    assert len(short) == 1 and short[0]["sum"] is None
    assert "01001,Autauga,Alabama" in short[0]["_rescued_data"]
    assert by_time["2024-01-01 00:15:00"]["_rescued_data"] is None
    assert {r["source_file"] for r in rows} == {"raw/outages/2024/a.csv"}


def test_reordered_header_fails(spark, scratch):
    _write(f"{scratch}/raw/b.csv", ["county,fips_code,state,sum,run_start_time", "Autauga,01001,Alabama,1,2024-01-01"])
    names = [f.name for f in RAW_OUTAGE_SCHEMA.fields]
    with pytest.raises(Exception, match="(?i)header|schema"):
        csv_text_batch(spark, f"{scratch}/raw", names).collect()
