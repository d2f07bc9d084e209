"""Readers for the raw occupation sources, with declared schemas and stored order."""

from jobscope.sources.tables import (
    EXPOSURE_OBSERVED,
    EXPOSURE_RATED,
    ORDER,
    SOURCES,
    SourceSet,
    SourceSpec,
    empty_source,
    load_landed_sources,
    load_sources,
    read_source,
)

__all__ = [
    "EXPOSURE_OBSERVED",
    "EXPOSURE_RATED",
    "ORDER",
    "SOURCES",
    "SourceSet",
    "SourceSpec",
    "empty_source",
    "load_landed_sources",
    "load_sources",
    "read_source",
]
