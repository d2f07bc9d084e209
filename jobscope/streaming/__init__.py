"""Structured Streaming versions of the per-occupation aggregates."""

from jobscope.streaming.aggregates import (
    context_matrix_from_updates,
    observed_exposure_from_updates,
    run_context_matrix_stream,
    run_observed_exposure_stream,
)

__all__ = [
    "context_matrix_from_updates",
    "observed_exposure_from_updates",
    "run_context_matrix_stream",
    "run_observed_exposure_stream",
]
