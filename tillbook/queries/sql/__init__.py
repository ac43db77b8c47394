"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

They document the expected results and let tests validate each Spark plan against a second engine.
A file declares its dependencies in a ``-- uses:`` line, and each becomes a common table expression
(CTE). ``-- uses: sheet=edited_sheet`` substitutes ``edited_sheet`` for ``sheet``.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable

# Jobs are named after their action, while SQL files are named after their result.
_RESULT_NAME_BY_JOB = {
    "publish_reports": "run_manifest",
    "publish_run_log": "sheet_logs",
    "recover_rejected_lines": "recovered_lines",
    "load_sales_mart": "sales_mart",
    "erase_lapsed_customers": "retained_customer_cells",
    "publish_chain": "chain_report_totals",
    "export_report_text": "product_report_text",
    "write_report": "brand_price_range",
    "stream_clean_sales": "streamed_clean_sales",
    "stream_brand_day_night": "brand_day_night",
    "stream_bill_level": "bill_level",
    "stream_top_consumers": "leader_boards",
    "stream_hourly_sales": "hourly_sales",
    "stream_customer_visits": "customer_visits",
    "stream_edited_product_totals": "edited_product_totals",
}


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models have none."""
    return _get_sql_file(_RESULT_NAME_BY_JOB.get(name, name)).is_file()


def build_statement(name: str) -> str:
    """Build the full SQL for a query or file. It reads views named after the input tables."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, "answer", _RESULT_NAME_BY_JOB.get(name, name))
    definitions = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM answer"


def _add_cte(ctes: dict[str, str], alias: str, name: str) -> None:
    if alias in ctes:
        return
    body = _get_sql_file(name).read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
        for dependency in line.split(", "):
            dependency_alias, _, dependency_name = dependency.partition("=")
            _add_cte(ctes, dependency_alias, dependency_name or dependency_alias)
    ctes[alias] = body


def _get_sql_file(name: str) -> Traversable:
    return resources.files(__package__).joinpath(f"{name}.sql")
