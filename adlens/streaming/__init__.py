"""Incremental versions of the reports, kept up to date as log files arrive."""

from adlens.streaming.running import (
    read_stream_location_report,
    read_stream_user_tag_weights,
    run_stream_location_report,
    run_stream_user_tag_weights,
)

__all__ = [
    "read_stream_location_report",
    "read_stream_user_tag_weights",
    "run_stream_location_report",
    "run_stream_user_tag_weights",
]
