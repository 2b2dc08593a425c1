"""Streaming forms of the jobs, on Structured Streaming.

Each job reads a table folder as a file stream (new files are new input), keeps its
progress and state in a checkpoint, and writes either to a file sink (append-only
outputs; exactly once through the sink's own log) or, for running aggregates, to a table of
updates of which the latest per key counts. Calling a job runs the stream over all
input available now and returns the current result as a batch DataFrame; calling it
again with the same location resumes where it stopped.
"""

from rankstats.streaming.jobs import (
    stream_concordance_counts_by_study,
    stream_daily_median_with_watermark,
    stream_median_by_study_metric,
    stream_noise_readings,
    stream_pair_file_validation_counts,
    stream_read_number_lines,
    stream_read_pair_lines,
    stream_readings_deduplicated,
    stream_spearman_by_study,
)

__all__ = [
    "stream_concordance_counts_by_study",
    "stream_daily_median_with_watermark",
    "stream_median_by_study_metric",
    "stream_noise_readings",
    "stream_pair_file_validation_counts",
    "stream_read_number_lines",
    "stream_read_pair_lines",
    "stream_readings_deduplicated",
    "stream_spearman_by_study",
]
