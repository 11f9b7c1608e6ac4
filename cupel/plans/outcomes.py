"""Per-table run statuses. A table's failure is recorded without stopping the other tables."""

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from cupel.errors import LoadError

log = logging.getLogger(__name__)

OK = "OK"
SKIPPED = "SKIPPED"
OVER_CAP = "OVER_CAP"
# FAILED: the table was written but failed a check. ERROR: its job raised an exception.
FAILED, ERROR = FAILURES = "FAILED", "ERROR"


def run_with_status(
    table: str, task: Callable[[], Mapping[str, Any]]
) -> dict[str, Any]:
    """Return the result of ``task`` (status OK by default), or its exception with status ERROR."""
    try:
        return {"status": OK, **task()}
    except Exception as exc:
        log.error("%s failed: %s", table, exc, exc_info=log.isEnabledFor(logging.DEBUG))
        return {"status": ERROR, "exception": f"{type(exc).__name__}: {exc}"}


def raise_on_error(report_df: DataFrame) -> DataFrame:
    """Return the run report (one row per table), or raise ``LoadError`` if any status is ERROR."""
    failures = [
        f"{r.table_name}: {r.exception}"
        for r in report_df.collect()
        if r.status == ERROR
    ]
    if failures:
        raise LoadError("\n".join(failures))
    return report_df
