"""Withdrawn files and changed thresholds: as if the installation had always been so, also after a stop."""

from __future__ import annotations

import os

import pytest

from countyrisk.session import use_utc
from countyrisk.streaming import pipeline, revision
from countyrisk.streaming.episodes import read_outage_episodes, update_outage_episodes
from countyrisk.streaming.refresh import refresh

OUTAGES = "fips_code,county,state,sum,run_start_time"
UTILITY = "FIPS,county_name,State,customers_out_count,timestamp,provider"
FILES = {
    "outages/a.csv": (OUTAGES, ["01001,Autauga,Alabama,4000,2024-01-01 00:15:00", "01003,Baldwin,Alabama,100,2024-01-02 00:15:00"]),
    "outages/bad file.csv": (OUTAGES, ["01001,Autauga,Alabama,9000,2024-01-01 00:15:00", "01005,Barbour,Alabama,7000,2024-03-02 00:15:00"]),
    "provider/c.csv": (UTILITY, ["01003,Baldwin,Alabama,3500,2024-01-02 00:30:00,North", "13001,Appling,Georgia,,2024-01-02 00:30:00,North"]),
}
# Stored tables name files as in a URL.
BAD = "outages/bad%20file.csv"
TABLES = ["bronze", "silver_outages", "silver_provider", "county_days", "risk_scores", "state_summary", "county_rankings"]


def _land(paths: pipeline.PipelinePaths, names) -> None:
    for name in names:
        header, lines = FILES[name]
        os.makedirs(os.path.dirname(f"{paths.landing_root}/{name}"), exist_ok=True)
        with open(f"{paths.landing_root}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join([header, *lines]) + "\n")


def _installation(spark, folder: str, names=tuple(FILES)) -> pipeline.PipelinePaths:
    paths = pipeline.PipelinePaths(f"{folder}/landing", f"{folder}/landing/outages", f"{folder}/landing/provider", f"{folder}/wh")
    use_utc(spark)
    _land(paths, names)
    return paths


def _tables(spark, paths: pipeline.PipelinePaths) -> dict[str, list]:
    found = {}
    for name in TABLES:
        df = spark.read.parquet(getattr(paths, name))
        df = df.select(sorted(c for c in df.columns if c not in ("processing_time", "load_batch")))
        found[name] = sorted(map(tuple, df.collect()), key=str)
    return found


@pytest.mark.parametrize("stop_at", [None, "_rewrite_without", "replace_county_days", "publish_if_changed"])
def test_withdrawn_files_leave_no_trace(spark, tmp_path, monkeypatch, stop_at):
    paths = _installation(spark, str(tmp_path / "a"))
    refresh(spark, paths)
    if stop_at:
        with monkeypatch.context() as patch:
            step, calls = getattr(revision, stop_at), []

            def stops(*args, **kwargs):
                # The first call of a step that runs for several tables still ends.
                if stop_at == "_rewrite_without" and not calls:
                    calls.append(1)
                    return step(*args, **kwargs)
                raise KeyboardInterrupt

            patch.setattr(revision, stop_at, stops)
            with pytest.raises(KeyboardInterrupt):
                revision.withdraw_source_files(spark, paths, [BAD])
        with pytest.raises(RuntimeError, match="stopped"):
            refresh(spark, paths)
    revision.withdraw_source_files(spark, paths, [BAD, "outages/unknown.csv"])
    expected = _installation(spark, str(tmp_path / "b"), ["outages/a.csv", "provider/c.csv"])
    refresh(spark, expected)
    assert _tables(spark, paths) == _tables(spark, expected)
    revision.withdraw_source_files(spark, paths, [BAD])
    refresh(spark, paths)
    assert _tables(spark, paths) == _tables(spark, expected)
    # The corrected file comes under a new name.
    os.rename(f"{paths.landing_root}/outages/bad file.csv", f"{paths.landing_root}/outages/good.csv")
    refresh(spark, paths)
    assert spark.read.parquet(paths.county_days).where("fips_code = '01005'").count() == 1


@pytest.mark.parametrize("stop_at", [None, "_move", "publish_if_changed"])
def test_a_changed_threshold_reaches_every_table(spark, tmp_path, monkeypatch, stop_at):
    paths = _installation(spark, str(tmp_path / "a"))
    refresh(spark, paths)
    before = _tables(spark, paths)
    if stop_at:
        with monkeypatch.context() as patch:
            step, calls = getattr(revision, stop_at), []

            def stops(*args, **kwargs):
                # The old county-days are moved away, the new ones not yet in place.
                if stop_at == "_move" and not calls:
                    calls.append(1)
                    return step(*args, **kwargs)
                raise KeyboardInterrupt

            patch.setattr(revision, stop_at, stops)
            with pytest.raises(KeyboardInterrupt):
                revision.change_major_threshold(spark, paths, 3000)
    report = revision.change_major_threshold(spark, paths, 3000)
    assert sorted(map(tuple, report.collect())) == [("ALABAMA", 3, 2, 3, 2, 3), ("GEORGIA", 1, 0, 0, 0, 0)]
    expected = _installation(spark, str(tmp_path / "b"))
    refresh(spark, expected, major_threshold=3000)
    assert _tables(spark, paths) == _tables(spark, expected)
    refresh(spark, paths)
    assert _tables(spark, paths) == _tables(spark, expected)
    revision.change_major_threshold(spark, paths, 5000)
    assert _tables(spark, paths) == before


def test_a_repeated_batch_of_utility_files_changes_nothing(spark, tmp_path):
    paths = _installation(spark, str(tmp_path), ["provider/c.csv"])
    pipeline.ensure_folders(spark, paths)
    pipeline.clean_provider_stream(spark, paths)
    update_outage_episodes(spark, paths)
    episodes = sorted(map(tuple, read_outage_episodes(spark, paths).collect()))
    # Without its commit, the micro-batch counts as stopped before its end and is repeated.
    for name in ("0", ".0.crc"):
        os.remove(f"{paths.checkpoint('silver_provider')}/commits/{name}")
    pipeline.clean_provider_stream(spark, paths)
    update_outage_episodes(spark, paths)
    assert sorted(map(tuple, read_outage_episodes(spark, paths).collect())) == episodes and len(episodes) == 2


def test_files_may_have_any_number_of_columns(spark, tmp_path):
    paths = _installation(spark, str(tmp_path), [])
    names = [f"x{i}" for i in range(100)] + ["state", "county", "date", "fips", "outage_count", "outage_count"]
    FILES["provider/wide [1].csv"] = (",".join(names), [",".join(["0"] * 100 + ["Alabama", "Autauga", "2024-01-01", "01001", '"1,234"', "9"])])
    try:
        _land(paths, ["provider/wide [1].csv"])
    finally:
        del FILES["provider/wide [1].csv"]
    pipeline.ensure_folders(spark, paths)
    pipeline.clean_provider_stream(spark, paths)
    rows = pipeline.read_cleaned(spark, paths.silver_provider).collect()
    assert [(r["fips_code"], r["customers_out"], r["source_file"]) for r in rows] == [("01001", 1234, "provider/wide%20%5B1%5D.csv")]
