"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

from tillbook.queries import (
    cleaning,
    controls,
    customers,
    estimates,
    ingestion,
    maintenance,
    models,
    publishing,
    quality,
    reports,
    sales,
    stores,
    streams,
    summaries,
)
from tillbook.queries.common import Query

_TOPICS = (
    reports,
    publishing,
    cleaning,
    summaries,
    ingestion,
    maintenance,
    quality,
    controls,
    stores,
    sales,
    customers,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in topic module order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if getattr(member, "is_query", False)
    }
