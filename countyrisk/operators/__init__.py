"""DataFrame-to-DataFrame operators: cleaning, rollup, history windows,
summaries, exact global ordering, splits, metrics, models and scoring."""
