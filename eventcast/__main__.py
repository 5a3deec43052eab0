"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files eventcast.zip eventcast/__main__.py JOB DATA_DIR OUTPUT_DIR [--format parquet|csv]
    python -m eventcast --list

The session's settings (master, shuffle partitions, checkpoint folder) come
from spark-submit or spark-defaults; only when no checkpoint folder is set
is a local one made, as in a laptop run.
"""

from __future__ import annotations

import argparse
import sys

from eventcast.plans import backtest, exchange, forecast, modelling, panels, preparation, profiles, search

JOBS = {
    "current_reports": preparation.current_event_reports,
    "clean_events": preparation.clean_events,
    "parse_day": preparation.parse_day_report,
    "daily_counts": panels.daily_counts,
    "daily_counts_multi": panels.daily_counts_multi,
    "dense_category_panel": panels.dense_category_panel,
    "densify_panel": panels.densify_panel,
    "cleaned_event_volume": panels.cleaned_event_volume,
    "asset_type_panel": panels.asset_type_panel,
    "enrich_dimension": panels.enrich_dimension,
    "rolling_features": panels.rolling_features_job,
    "dense_rolling_features": panels.dense_rolling_features,
    "area_rolling_features": panels.area_rolling_features,
    "design_matrix": panels.design_matrix_job,
    "persistence_metrics": modelling.persistence_metrics,
    "linear_fit": modelling.linear_fit,
    "ridge_fit": modelling.ridge_fit,
    "cross_val_r2_linear": modelling.cross_val_r2_linear,
    "cross_val_rmse": modelling.cross_val_rmse,
    "forest_fit": modelling.forest_fit,
    "feature_importances": modelling.feature_importances,
    "model_scorecard": modelling.model_scorecard,
    "linear_subset_sweep": search.linear_subset_sweep,
    "ridge_subset_sweep": search.ridge_subset_sweep,
    "trial_log_scan": search.trial_log_scan,
    "sweep_score_ranges": search.sweep_score_ranges,
    "table_profile": profiles.table_profile,
    "describe_numeric": profiles.describe_numeric,
    "pairwise_correlation": profiles.pairwise_correlation,
    "column_density": profiles.column_density,
    "incident_forecast": forecast.incident_forecast,
    "area_linear_forecast": forecast.area_linear_forecast,
    "cutoff_backtest_report": backtest.cutoff_backtest_report,
    "rolling_origin_backtest": backtest.rolling_origin_backtest,
    "backtest_error_summary": backtest.backtest_error_summary,
    "panel_runs_csv": exchange.csv_append_sink,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventcast", description="Run one eventcast job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}" for name, fn in sorted(JOBS.items())))
        return 0
    if not (args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")

    from pyspark.sql import SparkSession

    from eventcast.sources.csv import csv_writer

    spark = SparkSession.builder.appName(f"eventcast-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.format == "csv":
        csv_writer(result, header=True).csv(args.output_dir)
    else:
        result.write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
