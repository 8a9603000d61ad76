"""Every job by name, and a command line to run one and save its result.

    python -m roadlens.jobs NAME TABLES_DIR OUTPUT_DIR [--format parquet|csv|json]

The session comes from ``SparkSession.builder`` (so ``spark-submit`` settings
apply); ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from roadlens.plans import cells, feed, history, model, risk, streets

JOBS = {
    # raw history export
    "clean_history": history.clean_history,
    "model_input": history.model_input,
    "excluded_rows": history.excluded_rows,
    "crashes_by_hour": history.crashes_by_hour,
    "crashes_by_weekday": history.crashes_by_weekday,
    "crashes_by_month": history.crashes_by_month,
    "crashes_by_weekday_hour": history.crashes_by_weekday_hour,
    "crashes_by_year_month": history.crashes_by_year_month,
    "injury_rate_by_speed_bucket": history.injury_rate_by_speed_bucket,
    "injury_rate_by_condition": history.injury_rate_by_condition,
    "cause_profile": history.cause_profile,
    "high_risk_streets": history.high_risk_streets,
    "high_risk_beats": history.high_risk_beats,
    "history_quality": history.history_quality,
    "history_duplicates": history.history_duplicates,
    "recent_crashes": history.recent_crashes,
    "street_crash_totals": history.street_crash_totals,
    "street_directory": history.street_directory,
    # injury model
    "train_test_split": model.train_test_split,
    "feature_patterns": model.feature_patterns,
    "injury_model_coefficients": model.injury_model_coefficients,
    "holdout_auc": model.holdout_auc,
    "training_auc": model.training_auc,
    "holdout_confusion": model.holdout_confusion,
    "injury_scores": model.injury_scores,
    "flagged_predictions": model.flagged_predictions,
    "analyse_cleaned": model.analyse_cleaned,
    "analyse_history": model.analyse_history,
    # live feed
    "decode_messages": feed.decode_messages,
    "message_rejects": feed.message_rejects,
    "current_crashes": feed.current_crashes,
    "reject_summary": feed.reject_summary,
    "message_lateness": feed.message_lateness,
    "redelivery_profile": feed.redelivery_profile,
    "read_crash_feed": feed.read_crash_feed,
    "landed_crash_feed": feed.landed_crash_feed,
    "read_congestion_feed": feed.read_congestion_feed,
    "congestion_latest": feed.congestion_latest,
    "feed_field_coverage": feed.feed_field_coverage,
    "poll_feed": feed.poll_feed,
    "backfill_store": feed.backfill_store,
    "store_changes": feed.store_changes,
    "ingest_stream": feed.ingest_stream,
    "feed_to_store": feed.feed_to_store,
    "live_crash_features": feed.live_crash_features,
    "stream_crashes_by_hour": feed.stream_crashes_by_hour,
    "live_recent_crashes": feed.live_recent_crashes,
    "score_live_crashes": feed.score_live_crashes,
    "distinct_crashes_per_day": feed.distinct_crashes_per_day,
    "live_incident_alerts": feed.live_incident_alerts,
    # street reports
    "segment_speeds": streets.segment_speeds,
    "street_segment_report": streets.street_segment_report,
    "camera_totals": streets.camera_totals,
    "segment_hourly_speeds": streets.segment_hourly_speeds,
    "segment_speed_quantiles": streets.segment_speed_quantiles,
    "street_report_page": streets.street_report_page,
    "segment_speed_trend": streets.segment_speed_trend,
    "crash_hotspots": streets.crash_hotspots,
    "street_risk_profile": streets.street_risk_profile,
    "street_excess_injuries": risk.street_excess_injuries,
    "risk_patterns": risk.risk_patterns,
    "emergency_posts": risk.emergency_posts,
    "unified_crashes": risk.unified_crashes,
    "ingest_congestion": feed.ingest_congestion,
    "secondary_crashes": streets.secondary_crashes,
    "crash_speed_impact": streets.crash_speed_impact,
    "segment_crash_exposure": streets.segment_crash_exposure,
    # wide-column report cells
    "segment_records": cells.segment_records,
    "camera_records": cells.camera_records,
    "crash_records": cells.crash_records,
    "decode_counters": cells.decode_counters,
    "segment_speed_display": cells.segment_speed_display,
    "camera_display": cells.camera_display,
    "build_street_cells": cells.build_street_cells,
}


def main(argv: list[str] | None = None) -> None:
    from roadlens.session import build_session

    parser = argparse.ArgumentParser(description="Run one roadlens job and save its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output_dir", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = build_session()
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output_dir)


if __name__ == "__main__":
    main()
