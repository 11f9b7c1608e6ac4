"""Column-level masking policies for PII. All treatments preserve nulls."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    trim,
    year,
)

from cupel.functions.columns import column


def mask_letters(text: Column) -> Column:
    """Replace every Unicode letter with 'x'."""
    return regexp_replace(text, r"\p{L}", "x")


def mask_digits(text: Column) -> Column:
    """Replace all but the last four digits with '*'."""
    return regexp_replace(text, r"[0-9](?=(?:[^0-9]*+[0-9]){4})", "*")


def pseudonymize(text: Column, salt: str) -> Column:
    """Return a salted SHA-256 of the trimmed, lowercased text, so it still works as a join key."""
    return sha2(concat(lit(salt), nullif(lower(trim(text)), lit(""))), 256)


TREATMENTS = ("keep", "drop", "hash", "mask_letters", "mask_digits", "year")


@dataclass(frozen=True)
class ColumnPolicy:
    """The privacy treatment for one column, with an optional output name."""

    column: str
    treatment: str
    publish_as: str | None = None

    def __post_init__(self):
        if self.treatment not in TREATMENTS:
            raise ValueError(
                f"treatment must be one of {TREATMENTS}, not {self.treatment!r}"
            )


def apply_column_policies(
    df: DataFrame, policies: Sequence[ColumnPolicy], salt: str = ""
) -> DataFrame:
    """Apply the policies. Columns without a policy are dropped, so new columns cannot leak PII."""
    if not salt and any(policy.treatment == "hash" for policy in policies):
        raise ValueError("hashing needs a salt")
    transforms = {
        "keep": lambda value: value,
        "hash": lambda value: pseudonymize(value, salt),
        "mask_letters": mask_letters,
        "mask_digits": mask_digits,
        "year": year,
    }
    return df.select(
        [
            transforms[policy.treatment](column(policy.column)).alias(
                policy.publish_as or policy.column
            )
            for policy in policies
            if policy.treatment != "drop"
        ]
    )
