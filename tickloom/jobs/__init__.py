"""Batch jobs that read input directories and publish their results."""

from tickloom.jobs.access_files import ingest_files, merge_counts
from tickloom.jobs.nodes import score_death_risk
from tickloom.jobs.records import send_keyed_sums
from tickloom.jobs.sensors import (
    backfill_coherence,
    calibrate_sites,
    extract_readings,
    learn_thresholds,
)
from tickloom.jobs.series import smooth_until_converged
from tickloom.jobs.traffic import (
    backfill_differences,
    forecast_visits,
    log_window_updates,
    report_users,
    summarize_audiences,
)

__all__ = [
    "backfill_coherence",
    "backfill_differences",
    "calibrate_sites",
    "extract_readings",
    "forecast_visits",
    "ingest_files",
    "learn_thresholds",
    "log_window_updates",
    "merge_counts",
    "report_users",
    "score_death_risk",
    "send_keyed_sums",
    "smooth_until_converged",
    "summarize_audiences",
]
