"""Command line: ``python -m countyrisk <command> ...`` (or through spark-submit).

Commands:
  refresh  --landing ROOT --warehouse DIR [--model URI --scoring true --threshold 0.70]
           Take newly landed raw files and republish county-days, scores and summaries.
  train    --tables DIR [--out DIR]
           Fit and compare the four candidates on a tables folder; prints the leaderboard.
  score    --tables DIR --model URI [--threshold 0.70] [--out DIR]
           Score every county-day with a saved model and store the risk table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from countyrisk.plans import daily, training
from countyrisk.session import new_run_dir
from countyrisk.streaming.pipeline import PipelinePaths
from countyrisk.streaming.refresh import refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countyrisk")
    sub = parser.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh")
    r.add_argument("--landing", required=True, help="folder the raw files land under")
    r.add_argument("--outage-subdir", default="raw/outages")
    r.add_argument("--provider-subdir", default="raw/provider_feed")
    r.add_argument("--warehouse", required=True, help="folder for tables and stream progress")
    r.add_argument("--model", default=None)
    r.add_argument("--scoring", default="false")
    r.add_argument("--threshold", default="0.70")

    t = sub.add_parser("train")
    t.add_argument("--tables", required=True)
    t.add_argument("--out", default=None)

    s = sub.add_parser("score")
    s.add_argument("--tables", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--threshold", default="0.70")
    s.add_argument("--out", default=None)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"countyrisk-{args.command}").getOrCreate()
    if args.command == "refresh":
        root = args.landing.rstrip("/")
        paths = PipelinePaths(root, f"{root}/{args.outage_subdir}", f"{root}/{args.provider_subdir}", args.warehouse)
        days = refresh(spark, paths, args.model, args.scoring, args.threshold)
        print(f"county-days: {days.count()}")
    elif args.command == "train":
        run_dir = args.out or new_run_dir(spark, "training")
        outcome = training.train_risk_models(spark, daily.county_days(spark, args.tables), run_dir)
        outcome.leaderboard.show(truncate=False)
        print(f"winner model: {outcome.winner_model_path} threshold {outcome.selected_threshold}")
    elif args.command == "score":
        scores = training.risk_scores_job(spark, args.tables, args.model, args.threshold, args.out)
        print(f"scored county-days: {scores.count()}")


if __name__ == "__main__":
    main()
