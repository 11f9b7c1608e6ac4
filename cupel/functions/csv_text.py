"""Split a raw CSV record into a variable number of fields.

``from_csv`` needs the field count in advance, and hides both extra and missing fields.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    when,
    zip_with,
)


@dataclass(frozen=True)
class Dialect:
    """CSV delimiter and quoting options. By default a quote is escaped by doubling it.

    ``empty_value`` is the value returned for an empty quoted field.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    trim_leading: bool = False
    trim_trailing: bool = False
    empty_value: str = ""

    def split(self, record: Column) -> Column:
        """Split a record into fields and unquote them. Fields with malformed quoting are kept as is."""
        delimiter = _escape_regex(self.delimiter)
        if not self.quote:
            return self._split_unquoted(record)
        quote = _escape_regex(self.quote)
        escape = _escape_regex(self.escape)
        # Possessive quantifiers keep Java's regex engine from recursing on long fields.
        escaped = quote if self.escape == self.quote else "."
        quoted_pattern = self._padded(
            f"({quote}(?:[^{quote}{escape}]++|{escape}{escaped})*+){quote}"
        )
        unquoted_pattern = self._padded(
            rf"((?:(?!{' *+' * self.trim_trailing}(?:{delimiter}|\z)).)*+)"
        )
        field_pattern = lit(
            rf"(?s){delimiter}(?:{quoted_pattern}(?={delimiter}|\z)|{unquoted_pattern})"
        )

        def extract_value(quoted_match: Column, unquoted_match: Column) -> Column:
            unescaped = regexp_replace(
                quoted_match, rf"\A{quote}|{escape}([{quote}{escape}])", "$1"
            )
            value = when(quoted_match == self.quote, self.empty_value).otherwise(
                unescaped
            )
            return when(quoted_match == "", unquoted_match).otherwise(value)

        prefixed = concat(lit(self.delimiter), record)
        fields = zip_with(
            *(regexp_extract_all(prefixed, field_pattern, group) for group in (1, 2)),
            extract_value,
        )
        return when(record.contains(self.quote), fields).otherwise(
            self._split_unquoted(record)
        )

    @property
    def unquoted_field(self) -> str:
        """Regex for a field that contains no quotes or delimiters."""
        return f"[^{_escape_regex(self.delimiter + self.quote)}]++"

    def record_of(self, field_patterns: Iterable[str]) -> str:
        """Build a regex for a full record in which each field is empty or matches its pattern."""
        optional_patterns = (f"(?:{pattern})?+" for pattern in field_patterns)
        return rf"\A{_escape_regex(self.delimiter).join(optional_patterns)}\z"

    def enclosed(self, value: Column) -> Column:
        """Escape and quote ``value`` as a CSV field."""
        special_chars = f"[{_escape_regex(self.quote + self.escape)}]"
        escaped = regexp_replace(
            value, special_chars, _escape_regex(self.escape) + "$0"
        )
        return concat(lit(self.quote), escaped, lit(self.quote))

    def _split_unquoted(self, record: Column) -> Column:
        record = ltrim(record) if self.trim_leading else record
        record = rtrim(record) if self.trim_trailing else record
        delimiter = _escape_regex(self.delimiter)
        return F.split(
            record, " *" * self.trim_trailing + delimiter + " *" * self.trim_leading
        )

    def _padded(self, pattern: str) -> str:
        return " *+" * self.trim_leading + pattern + " *+" * self.trim_trailing


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else "\\" + char for char in text)
