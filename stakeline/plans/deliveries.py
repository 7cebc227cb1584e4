"""Report a run's delivery status for the run ledger, and fail the run if a required source is missing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from stakeline.functions.expressions import to_aliased_columns
from stakeline.plans.archiving import NoExportsError
from stakeline.sources.layouts import Source, get_source_names


class MissingSourcesError(NoExportsError):
    """Raised when a required source has no exports."""


def get_delivery_status(
    files: DataFrame | None,
    sources: Sequence[Source],
    expected_variants: Iterable[str] = (),
) -> dict:
    """Return delivered and missing sources and variants, and the time window, for manifest items or ledger entries."""
    aggregations = to_aliased_columns(
        {
            "window_start": "min(window_start)",
            "window_end": "max(window_end)",
            "files": "count(*)",
        }
    )
    # Only one row per source and export variant is collected.
    variant_stats = (
        []
        if files is None
        else files.groupBy("source_name", "task_variant").agg(*aggregations).collect()
    )
    variant_stats.sort(key=lambda row: (row.source_name, row.task_variant or ""))
    delivered_sources = sorted({row.source_name for row in variant_stats})
    delivered_variants = {
        (row.task_variant or "").partition("__")[0] for row in variant_stats
    }
    window_starts, window_ends = (
        [row[bound].isoformat(" ", "seconds") for row in variant_stats if row[bound]]
        for bound in ("window_start", "window_end")
    )
    return {
        "source_success": delivered_sources,
        "source_fail": {
            name: "no_export"
            for name in get_source_names(sources)
            if name not in delivered_sources
        },
        "task_variant_success": [row.asDict() for row in variant_stats],
        "task_variant_fail": [
            variant
            for variant in expected_variants
            if variant not in delivered_variants
        ],
        "window_start": min(window_starts, default=""),
        "window_end": max(window_ends, default=""),
    }


def require_sources(status: dict, core_sources: Iterable[Source]) -> None:
    """Raise :class:`MissingSourcesError` if a :func:`get_delivery_status` result lists any core source as failed."""
    if missing := sorted(status["source_fail"].keys() & get_source_names(core_sources)):
        raise MissingSourcesError(f"no export of {', '.join(missing)}")
