"""Named row-level data quality rules that warn, drop rows or fail a load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lit

from cupel.errors import QualityError
from cupel.frames import create_local_df
from cupel.functions.columns import all_of

log = logging.getLogger(__name__)

ACTIONS = ("warn", "drop", "fail")
REPORT_SCHEMA = "rule_name string, action string, checked_rows bigint, violations bigint, kept_rows bigint"


@dataclass(frozen=True)
class Expectation:
    """A SQL ``condition`` that every row should satisfy. A null result counts as a violation."""

    name: str
    condition: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, not {self.action!r}")

    def is_met(self) -> Column:
        return coalesce(expr(self.condition), lit(False))


def enforce_expectations(
    df: DataFrame, rules: Sequence[Expectation]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass every 'drop' rule, and a report with one row per rule.

    Violations are counted in a single scan of only the referenced columns. A violated 'fail' rule
    raises ``QualityError`` eagerly, before the caller starts writing.
    """
    is_valid = all_of(rule.is_met() for rule in rules if rule.action == "drop")
    violation_exprs = [count_if(~rule.is_met()) for rule in rules]
    total_count, valid_count, *violation_counts = df.agg(
        F.count("*"), count_if(is_valid), *violation_exprs
    ).collect()[0]

    report = []
    for rule, count in zip(rules, violation_counts, strict=True):
        if count and rule.action == "fail":
            raise QualityError(
                f"{count} of {total_count} rows break the rule {rule.name}"
            )
        if count:
            log.warning(
                "%d of %d rows break the rule %s", count, total_count, rule.name
            )
        metrics = {
            "checked_rows": total_count,
            "violations": count,
            "kept_rows": valid_count,
        }
        report.append({"rule_name": rule.name, "action": rule.action, **metrics})
    return df.filter(is_valid), create_local_df(df.sparkSession, report, REPORT_SCHEMA)
