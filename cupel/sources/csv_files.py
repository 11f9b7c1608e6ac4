"""Read CSV files whose headers differ from one another.

Spark's CSV source maps the fields of all files by position, so a reordered header silently swaps
values. Here Spark only splits files into records, which keeps bulk exports splittable. Each
record's fields are then mapped to columns using its own file's header.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_and,
    btrim,
    coalesce,
    collect_set,
    count_if,
    format_string,
    get,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_instr,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from cupel.frames import collect_metadata
from cupel.functions.columns import any_of, with_pushdown_barrier, nested_literal
from cupel.functions.csv_text import Dialect
from cupel.functions.json_text import merge_objects
from cupel.functions.lineage import FILE_PATH, RESCUED_DATA, SOURCE_FORMAT
from cupel.functions.text_types import SAFE_CAST_PATTERNS, FILE_TYPES, TYPES_BY_NAME
from cupel.sources import records
from cupel.sources.landing import FileSet, join_file_metadata
from cupel.sources.settings import TableSettings, is_option_enabled

_PASSTHROUGH_OPTIONS = ("encoding", "comment", "linesep")
_INFERENCE_SAMPLE_ROWS = 1000
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_HEADER_MAPPING_SCHEMA = (
    "struct<positions: array<int>, labels: array<string>, leaves_fields: boolean>"
)


class ColumnType(NamedTuple):
    group: str
    column_name: str
    data_type: str
    filled: int


class CsvReader(records.RecordReader):
    file_format = "csv"

    def __init__(self, files: FileSet, settings: TableSettings):
        super().__init__(files, settings)
        quote = self.options.get("quote", '"')
        self.dialect = Dialect(
            delimiter=self.options["delimiter"].replace("\\t", "\t"),
            quote=quote,
            escape=self.options.get("escape") or quote,
            trim_leading=is_option_enabled(self.options, "ignoreleadingwhitespace"),
            trim_trailing=is_option_enabled(self.options, "ignoretrailingwhitespace"),
            empty_value=self.options.get("emptyvalue", ""),
        )
        self._has_header = is_option_enabled(self.options, "header")
        self._spans_lines = is_option_enabled(self.options, "multiline") and bool(quote)

    @cached_property
    def _texts(self) -> DataFrame:
        """The raw records, excluding blank lines and comments.

        All passes share one file listing, so a file is never read without its own header.
        """
        raw_df = self._scan_quoted_records() if self._spans_lines else self.scan_lines()
        is_comment = lit(False)
        if (comment := self.options.get("comment")) and not self._spans_lines:
            is_comment = F.col("text").startswith(comment)
        return raw_df.filter(~records.is_blank(F.col("text")) & ~is_comment)

    def headers(self) -> DataFrame:
        """Return each file's lowercased header ``names``, or ``_c0``, ``_c1``, ... if it has none.

        The ``first`` record is flagged ``unique`` if it is the only record in the file that
        contains letters but no digits.
        """
        is_header_like = _has_letters_without_digits(F.col("text"))
        first_is_header_like = _has_letters_without_digits(F.col("first"))
        first_lines_df = records.first_line_per_file(
            self._texts, F.col("text"), count_if(is_header_like).alias("wordy")
        )
        fields = self.dialect.split(F.col("first"))
        if self._has_header:
            names = transform(fields, lambda name: lower(name))
        else:
            names = transform(
                fields, lambda _, position: format_string("_c%d", position)
            )
        is_unique = first_is_header_like & (F.col("wordy") == 1)
        return self.files.keep_chosen(
            first_lines_df.filter(F.col("first").isNotNull())
        ).withColumns(
            {
                "rel_path": self.files.path_at(F.col("uri")),
                "names": names,
                "unique": is_unique,
            }
        )

    def column_types(self, group: Column | None = None) -> list[ColumnType]:
        """Infer each column's type from all of its values, per group of files.

        ``group`` is an expression over a file's ``rel_path``. Types are inferred by position within
        each header layout, so a task emits one row per layout, and names are resolved afterwards.
        """
        file_layouts_df = self._parts(lit("") if group is None else group)
        rows_df = join_file_metadata(
            self._rows, file_layouts_df, self._file_count, "inner"
        )
        # Treat each header as a record without values, so that every column is reported.
        return self._judge(
            rows_df.unionByName(file_layouts_df, allowMissingColumns=True)
        )

    def _parts(self, group: Column) -> DataFrame:
        layout_index = self._layout_number().alias("layout")
        return self._kept_headers.select("uri", group.alias("group"), layout_index)

    def _inferred_types(self) -> dict[str, str]:
        """Infer the same types as :meth:`column_types` without parsing most records.

        A sample gives a candidate type for each column. One regex per layout then filters out the
        records that match those types, and only the rest are checked field by field.
        """

        def infer_types(df: DataFrame) -> dict[str, str]:
            return {
                col.column_name: col.data_type for col in self._judge(df) if col.filled
            }

        rows_df = join_file_metadata(
            self._rows, self._parts(lit("")), self._file_count, "inner"
        )
        if "locale" in self.options or self.dialect.delimiter not in (
            ",",
            ";",
            "|",
            "\t",
        ):
            return infer_types(rows_df)
        types = infer_types(rows_df.limit(_INFERENCE_SAMPLE_ROWS))
        type_patterns = SAFE_CAST_PATTERNS | {"string": self.dialect.unquoted_field}
        record_patterns = [
            self.dialect.record_of(
                type_patterns.get(types.get(name), "") for name in layout.names
            )
            for layout in self._layouts
        ]
        matches_types = (
            regexp_instr(
                "text",
                nested_literal(record_patterns, "array<string>")[F.col("layout")],
            )
            > 0
        )
        for name, required_type in infer_types(rows_df.filter(~matches_types)).items():
            types[name] = FILE_TYPES.common(
                required_type, types.get(name, required_type)
            )
        return types

    def _judge(self, df: DataFrame) -> list[ColumnType]:
        max_fields = max((len(layout.names) for layout in self._layouts), default=0)
        if not max_fields:
            return []
        cells = {
            f"cell_{position}": get("fields", position)
            for position in range(max_fields)
        }
        stats_df = (
            self._with_fields(df)
            .withColumns(cells)
            .withColumns(
                {name: self.without_locale(self._filled(F.col(name))) for name in cells}
            )
            .groupBy("group", "layout")
            .agg(array(*map(FILE_TYPES.agreement, cells)), array(*map(F.count, cells)))
        )
        masks = defaultdict(list)
        non_null_counts = Counter()
        for group, layout_index, cell_masks, counts in collect_metadata(
            stats_df, "header layouts"
        ):
            names = self._layouts[layout_index].names
            for name, mask, count in zip(names, cell_masks, counts, strict=False):
                masks[group, name].append(mask)
                non_null_counts[group, name] += count
        return [
            ColumnType(*key, FILE_TYPES.choose(masks[key]), non_null_counts[key])
            for key in masks
        ]

    def discover(self, typed_already: Collection[str] = ()) -> StructType:
        """Discover the schema, running type inference only if there are new columns."""
        types = {name: "string" for layout in self._layouts for name in layout.names}
        if self.infers_types and set(types) - set(typed_already):
            types |= self._inferred_types()
        return StructType(
            [StructField(name, TYPES_BY_NAME[dtype]) for name, dtype in types.items()]
        )

    def typed(self, schema: StructType) -> DataFrame:
        names = [field.name.lower() for field in schema]
        raw_values = {name: F.col(f"text_{i}") for i, name in enumerate(names)}
        typed_values = {name: F.col(f"value_{i}") for i, name in enumerate(names)}
        typed_df = self._with_texts(names).withColumns(
            {
                f"value_{i}": self.fit(raw_values[names[i]], f.dataType)
                for i, f in enumerate(schema)
            }
        )

        non_string_names = [
            f.name.lower() for f in schema if f.dataType != TYPES_BY_NAME["string"]
        ]
        invalid_values = {
            name: when(typed_values[name].isNull(), raw_values[name])
            for name in non_string_names
        }
        cast_failed = {name: text.isNotNull() for name, text in invalid_values.items()}
        unmapped_json = F.col("unbound")
        rescued_data = when(
            any_of([*cast_failed.values(), unmapped_json.isNotNull()]),
            merge_objects(_json_object(invalid_values), unmapped_json),
        )
        field_count_diff = size("fields") - size("binding.labels")
        has_bad_value = any_of(
            cast_failed[name]
            for name in non_string_names
            if name in self.declared_names
        )
        parse_error = (
            when(field_count_diff > 0, "too_many_fields")
            .when(field_count_diff < 0, "too_few_fields")
            .when(has_bad_value, "bad_value")
        )
        return typed_df.select(
            *[typed_values[field.name.lower()].alias(field.name) for field in schema],
            rescued_data.alias(RESCUED_DATA),
            self.files.path_at(F.col("uri")).alias(FILE_PATH),
            lit(self.file_format).alias(SOURCE_FORMAT),
            array(_json_object(raw_values), unmapped_json).alias(
                records.ORIGINAL_VALUES
            ),
            F.col("text").alias(records.RAW_RECORD),
            lit(True).alias(records.IS_LINE),
            parse_error.alias(records.PARSE_ERROR),
        )

    def _with_texts(self, columns: Sequence[str]) -> DataFrame:
        """Return records with raw values as ``text_<i>``, unmapped fields as ``unbound`` JSON."""
        fields = F.col("fields")
        rescue_keys = F.col("binding.labels")
        positional_key_format = _unused_column_prefix(columns) + "%d"

        def build_rescue_entry(text: Column, position: Column) -> Column:
            is_extra_field = position >= size(rescue_keys)
            key = when(is_extra_field, format_string(positional_key_format, position))
            key = key.otherwise(get(rescue_keys, position))
            return when(
                key.isNotNull() & self._filled(text).isNotNull(), struct(key, text)
            )

        entries = sort_array(array_compact(transform(fields, build_rescue_entry)))
        has_unmapped = (size(fields) > size(rescue_keys)) | F.col(
            "binding.leaves_fields"
        )
        unmapped_json = when(
            has_unmapped, nullif(to_json(map_from_entries(entries)), lit("{}"))
        )
        positions = F.col("binding.positions")
        raw_values = (
            self._filled(get(fields, positions[i])) for i in range(len(columns))
        )
        # A lambda disables codegen for its whole projection, so compute this column separately.
        df = self._with_fields(self._bound_rows(columns))
        df = df.withColumn("unbound", with_pushdown_barrier(unmapped_json))
        return df.withColumns({f"text_{i}": text for i, text in enumerate(raw_values)})

    def _bound_rows(self, columns: Sequence[str]) -> DataFrame:
        """Return the records with their file's header mapping as ``binding``.

        The join is skipped when all files share one layout.
        """
        layouts = (
            [columns]
            if self.settings.by_position
            else [row.names for row in self._layouts]
        )
        mappings = [
            _map_header_to_columns(names, columns) for names in layouts or [columns]
        ]
        if len(mappings) == 1:
            rows_df = self.files.keep_chosen(self._rows)
            return rows_df.withColumn(
                "binding", nested_literal(mappings[0], _HEADER_MAPPING_SCHEMA)
            )
        mapping = nested_literal(mappings, f"array<{_HEADER_MAPPING_SCHEMA}>")[
            self._layout_number()
        ]
        file_mappings_df = self._kept_headers.select("uri", mapping.alias("binding"))
        return join_file_metadata(
            self._rows, file_mappings_df, self._file_count, "inner"
        )

    def _layout_number(self) -> Column:
        layouts = nested_literal(
            [layout.names for layout in self._layouts], "array<array<string>>"
        )
        return array_position(layouts, F.col("names")).cast("int") - 1

    @cached_property
    def _kept_headers(self) -> DataFrame:
        return self.keep(self.headers())

    @cached_property
    def _layouts(self) -> list[Row]:
        """The distinct header layouts, most common first.

        Each has its file count (``files``) and its raw header lines (``spellings``).
        """
        layouts_df = self._kept_headers.groupBy("names").agg(
            F.count("*").alias("files"),
            collect_set(when(lit(self._has_header), F.col("first"))).alias("spellings"),
            bool_and("unique").alias("unique"),
        )
        layouts = collect_metadata(layouts_df, "different headers")
        return sorted(layouts, key=lambda layout: (-layout.files, layout.names))

    @property
    def _file_count(self) -> int:
        return sum(layout.files for layout in self._layouts)

    @cached_property
    def _rows(self) -> DataFrame:
        """One row per data record, with its source file ``uri`` and raw ``text``."""
        df = self._texts.select("uri", "text")
        if self._has_header:
            df = self._without_headers(df)
        if self._spans_lines:
            df = records.repartition_if_skewed(
                df, records.FileSizes.of(self.files.listing())
            )
        return df

    def _with_fields(self, df: DataFrame) -> DataFrame:
        return df.withColumn("fields", self.dialect.split(F.col("text")))

    def _without_headers(self, df: DataFrame) -> DataFrame:
        """Drop header rows by matching their text, preserving data rows identical to a header."""
        matches_header = F.col("text").isin(
            [text for row in self._layouts for text in row.spellings]
        )
        if all(layout.unique for layout in self._layouts):
            return df.filter(~matches_header)
        matching_data_df = df.filter(matches_header).exceptAll(
            self._kept_headers.select("uri", "first")
        )
        return df.filter(~matches_header).union(self.keep(matching_data_df))

    def _scan_quoted_records(self) -> DataFrame:
        """Read the raw ``text`` of each record, allowing quoted fields to span lines.

        The schema has a single data column, so Spark returns any wider record intact in the corrupt
        record column. Inside the reader's context manager, all passes share one scan.
        """
        dialect = self.dialect
        passthrough = {
            name: self.options[name]
            for name in _PASSTHROUGH_OPTIONS
            if name in self.options
        }
        reader = self.files.spark.read.format("csv").schema("only string, whole string")
        reader = reader.options(
            multiLine=True,
            columnNameOfCorruptRecord="whole",
            inputBufferSize=2**16,
            sep=dialect.delimiter,
            quote=dialect.quote,
            escape=dialect.escape,
            **{"linesep": "\n", **passthrough},
        )
        single_field = records.strip_trailing_cr(F.col("only"))
        quoted_field = dialect.enclosed(coalesce(single_field, lit("")))
        single_field = when(records.is_blank(single_field), "").otherwise(quoted_field)
        text = coalesce(btrim("whole", lit("\r\n")), single_field)
        raw_df = records.with_file_metadata(
            self.files.scan(reader, self.file_format), text
        )
        return self.keep(raw_df) if self._is_open else raw_df

    def _filled(self, text: Column) -> Column:
        return self.unless_null_marker(when(text != "", text))


def _json_object(fields: dict[str, Column]) -> Column:
    sorted_fields = [fields[name].alias(name) for name in sorted(fields)]
    return to_json(struct(*sorted_fields), _IGNORE_NULLS_OPTIONS)


def _has_letters_without_digits(text: Column) -> Column:
    return ~text.rlike("[0-9]") & text.rlike(r"\p{L}")


def _is_positional(name: str) -> bool:
    return re.fullmatch(r"_c[0-9]+", name) is not None


def _unused_column_prefix(columns: Sequence[str]) -> str:
    """Return a collision-free prefix for rescuing fields by position when their name is unusable."""
    return "_C" if any(map(_is_positional, columns)) else "_c"


def _map_header_to_columns(
    header: Sequence[str], columns: Sequence[str]
) -> dict[str, Any]:
    """Map each column to its header position (-1 if missing) and other fields to rescue keys.

    If a header name is duplicated, its first occurrence is used.
    """
    first_positions = {
        name: position for position, name in reversed(list(enumerate(header)))
    }
    mapped_positions = {
        first_positions[name] for name in columns if name in first_positions
    }

    def get_rescue_key(position: int, name: str) -> str | None:
        if position in mapped_positions:
            return None
        is_usable = (
            name and first_positions[name] == position and not _is_positional(name)
        )
        return name if is_usable else f"{_unused_column_prefix(columns)}{position}"

    return {
        "positions": [first_positions.get(name, -1) for name in columns],
        "labels": [
            get_rescue_key(position, name) for position, name in enumerate(header)
        ],
        "leaves_fields": len(mapped_positions) < len(header),
    }
