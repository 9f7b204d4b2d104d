"""Structured Streaming jobs that keep derived tables current as input files arrive.

Each ``run_*`` job reads Parquet files as they land in a source folder, keeps
its progress in a checkpoint folder and writes to an output folder; the
matching ``read_*`` function returns the table's current state. See
:mod:`proxima.streaming.jobs` for how restarts and replays stay exactly-once.
"""

from proxima.streaming.jobs import (
    read_applied_batches,
    read_change_batches,
    read_closest_pairs,
    read_daily_totals,
    read_daily_vectors,
    read_point_lines_load,
    read_point_lines_quarantine,
    read_readings_dedup,
    run_change_batches,
    run_closest_pairs,
    run_daily_totals,
    run_daily_vectors,
    run_point_lines_load,
    run_readings_dedup,
    seed_point_store,
)
from proxima.streaming.text_folder import read_text_folder_pairs, read_text_folder_quarantine, run_text_folder_pairs

__all__ = [
    "read_applied_batches",
    "read_change_batches",
    "read_closest_pairs",
    "read_daily_totals",
    "read_daily_vectors",
    "read_point_lines_load",
    "read_point_lines_quarantine",
    "read_readings_dedup",
    "read_text_folder_pairs",
    "read_text_folder_quarantine",
    "run_change_batches",
    "run_closest_pairs",
    "run_daily_totals",
    "run_daily_vectors",
    "run_point_lines_load",
    "run_readings_dedup",
    "run_text_folder_pairs",
    "seed_point_store",
]
