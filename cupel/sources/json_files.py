"""Read a mix of JSON Lines files and multiline JSON documents.

Spark's JSON source must be configured for one layout, and silently keeps only the first record of
a JSON Lines file read in multiline mode. This reader detects each file's layout from its first line.

Spark parses every record once. Records that round-trip losslessly through the schema take the fast
path. Only the rest, such as malformed records or schema mismatches, fall back to an exact parser.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    is_variant_null,
    lit,
    lower,
    ltrim,
    map_entries,
    map_from_arrays,
    map_from_entries,
    schema_of_variant_agg,
    sort_array,
    to_json,
    try_parse_json,
    variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from cupel.frames import collect_metadata
from cupel.functions import json_exact, json_text
from cupel.functions.columns import (
    all_of,
    with_pushdown_barrier,
    nested_literal,
    is_orderable,
)
from cupel.functions.lineage import FILE_PATH, RESCUED_DATA, SOURCE_FORMAT
from cupel.functions.text_types import CONTAINER_TYPES, TYPES_BY_NAME
from cupel.shipping import ship_library
from cupel.sources import records
from cupel.sources.landing import join_file_metadata
from cupel.sources.settings import LENIENT_JSON_OPTIONS, is_option_enabled

# Rescued data key for a malformed record's raw text. Field names are lowercased, so none can collide.
BROKEN_RECORD = "BROKEN_RECORD"

CONTAINER_KINDS = ("object", "array")
_INITIAL_DEPTH = 3
_RECORDS_PER_BATCH = 5000

type FieldPath = Iterable[str | None]


class JsonReader(records.RecordReader):
    file_format = "json"

    def field_kinds(self, *group_cols: Column) -> list[Row]:
        """Count non-null ``values`` by file group, ``path`` and JSON type (``kind``).

        A path is a list of field names, with None for array elements. Each scan flattens records
        to a fixed depth, which is increased only if unexpanded objects or arrays remain.
        """
        depth = _INITIAL_DEPTH
        while True:
            kind_counts = collect_metadata(
                self._kinds(group_cols, depth), "JSON fields"
            )
            if not any(
                row.kind in CONTAINER_KINDS and len(row.path) == depth
                for row in kind_counts
            ):
                return kind_counts
            depth *= 2

    def discover(self, typed_already: Collection[str] = ()) -> StructType:
        """Infer the schema with Spark's schema merging, flattening records only on type conflicts."""
        merged_ddl = self._objects().agg(schema_of_variant_agg("node")).collect()[0][0]
        if "VARIANT" in merged_ddl:
            kinds = [(row.path, row.kind) for row in self.field_kinds()]
        else:
            kinds = _iter_field_kinds(
                DataType.fromDDL(merged_ddl.replace("OBJECT<", "STRUCT<"))
            )
        return FieldTree(kinds).as_struct(self.infers_types)

    def typed(self, schema: StructType) -> DataFrame:
        raw_cols = {field.name.lower(): self._text(field) for field in schema}
        typed_cols = {name: col(f"value_{i}") for i, name in enumerate(raw_cols)}
        types = {field.name.lower(): field.dataType for field in schema}
        cast_exprs = (
            json_text.convert(raw_cols[name], types[name], self.fit)
            for name in raw_cols
        )
        cast_failures = array(
            *(
                when(
                    json_text.has_cast_failure(raw_cols[n], typed_cols[n], types[n]), n
                )
                for n in raw_cols
            )
        )
        rescued_names = concat(coalesce("exact.misfits", array()), cast_failures)
        scalar_names = [
            name for name in raw_cols if not isinstance(types[name], CONTAINER_TYPES)
        ]
        scalar_map = map_from_arrays(
            nested_literal(scalar_names, "array<string>"),
            array(*(raw_cols[name].cast("string") for name in scalar_names)).cast(
                "array<string>"
            ),
        )
        rescued_entries = F.filter(
            map_entries(coalesce("exact.members", scalar_map)),
            lambda entry: array_contains("misfits", entry["key"]),
        )
        is_malformed = col("texts").isNull()
        rescued_data = when(is_malformed, create_map(lit(BROKEN_RECORD), "text")).when(
            array_max("misfits").isNotNull(),
            map_from_entries(sort_array(rescued_entries)),
        )
        has_bad_value = arrays_overlap(
            "misfits", nested_literal(self.declared_names, "array<string>")
        )
        return (
            self._with_texts(schema)
            .withColumns({f"value_{i}": value for i, value in enumerate(cast_exprs)})
            .withColumn("misfits", rescued_names)
            # A higher-order function disables codegen for its whole projection, so isolate this one.
            .withColumn("rescued", with_pushdown_barrier(to_json(rescued_data)))
            .select(
                *[typed_cols[field.name.lower()].alias(field.name) for field in schema],
                col("rescued").alias(RESCUED_DATA),
                self.files.path_at(col("uri")).alias(FILE_PATH),
                lit(self.file_format).alias(SOURCE_FORMAT),
                array("canonical", when(is_malformed, col("text"))).alias(
                    records.ORIGINAL_VALUES
                ),
                col("text").alias(records.RAW_RECORD),
                col("is_line").alias(records.IS_LINE),
                when(is_malformed, "broken")
                .when(has_bad_value, "bad_value")
                .alias(records.PARSE_ERROR),
            )
        )

    def _with_texts(self, schema: StructType) -> DataFrame:
        """Add ``canonical`` (canonical JSON), ``texts`` (schema fields as strings) and ``exact``
        (the fallback parser's result, if needed). The first two are null for malformed records.
        """
        string_schema = json_text.to_string_schema(schema)
        quoting = self._quoting(schema)
        result_schema = StructType.fromDDL(json_exact.RECORD_TYPE)
        arrow_type = pa.struct(to_arrow_schema(result_schema))

        def parse_exact(texts: pa.Array) -> pa.Array:
            parsed = [
                json_exact.parse_record(t, string_schema, quoting)
                for t in _decode_strings(texts.drop_null())
            ]
            not_null = texts.is_valid().to_numpy(zero_copy_only=False)
            return pa.array(parsed, arrow_type).take(
                pa.array(not_null.cumsum() - 1, mask=~not_null)
            )

        exact = col("exact")
        use_fast_path = col("is_plain")
        fallback_result = arrow_udf(parse_exact, result_schema)(
            when(~use_fast_path, col("text"))
        )
        exact_texts = try_parse_json(exact["texts"]).try_cast(string_schema)
        exact_canonical = to_json(try_parse_json(exact["normal"]))
        return (
            self._texts.withColumn(
                "parsed", with_pushdown_barrier(json_text.parse(col("text")))
            )
            .withColumn("texts", json_text.to_struct(col("parsed"), string_schema))
            .withColumn("printed", to_json("parsed"))
            .withColumn("canonical", json_text.canonicalize(col("printed")))
            .withColumn(
                "is_plain", with_pushdown_barrier(self._is_plain(schema, quoting))
            )
            .withColumn("exact", with_pushdown_barrier(fallback_result))
            .withColumn(
                "texts", when(use_fast_path, col("texts")).otherwise(exact_texts)
            )
            .withColumn(
                "canonical",
                when(use_fast_path, col("canonical")).otherwise(exact_canonical),
            )
        )

    def _is_plain(self, schema: StructType, quoting: dict[str, bool]) -> Column:
        """Check whether Spark's parse of a record is guaranteed to match the exact parser's."""
        checks = [
            json_text.matches_canonical_json(col("texts"), col("canonical")),
            ~json_text.has_rewritten_number(col("text")),
        ]
        for name, expects_string in quoting.items():
            is_string = json_text.member_is_string(col("parsed"), name)
            checks.append(col("texts")[name].isNull() | (is_string == expects_string))
        for field in schema:
            if isinstance(field.dataType, CONTAINER_TYPES):
                converted = json_text.convert(
                    self._text(field), field.dataType, self.fit
                )
                checks.append(
                    ~json_text.has_cast_failure(
                        self._text(field), converted, field.dataType
                    )
                )
        if not is_orderable(schema):
            # Maps and variants accept arbitrary keys, including ones that still need lowercasing.
            checks.append(~col("canonical").rlike(r'\p{Lu}[^"]*+":'))
        return coalesce(all_of(checks), lit(False))

    def _quoting(self, schema: StructType) -> dict[str, bool]:
        """Map each strictly typed column to whether its JSON values must be quoted.

        String columns accept any JSON type unless an explicit schema is set.
        """
        return {
            field.name.lower(): expects_string
            for field in schema
            if field.name.lower() in self.declared_names
            and not self.settings.json_as_text
            if self.settings.schema or not isinstance(field.dataType, StringType)
            if (expects_string := json_text.is_quoted_type(field.dataType)) is not None
        }

    def _text(self, field: StructField) -> Column:
        text = col("texts")[field.name.lower()]
        is_scalar = isinstance(json_text.to_string_schema(field.dataType), StringType)
        return self.unless_null_marker(text) if is_scalar else text

    def _objects(self) -> DataFrame:
        """Return each well-formed record as a variant ``node``, with its file's ``rel_path``."""
        parsed = col("parsed")
        return (
            self._texts.withColumn(
                "parsed", with_pushdown_barrier(json_text.parse(col("text")))
            )
            .where(json_text.is_single_object(parsed))
            .withColumn("node", variant_get(parsed, "$[0]", "variant"))
            .select("node", self.files.path_at(col("uri")).alias("rel_path"))
        )

    def _kinds(self, group_cols: Iterable[Column], depth: int) -> DataFrame:
        path, value = col("path"), col("node")
        root_path = array().cast("array<string>").alias("path")
        nodes_df = self._objects().select(*group_cols, root_path, value)
        group_keys = nodes_df.columns[:-2]
        children_df = self.files.spark.tvf.variant_explode_outer(value.outer())
        # Scalars and empty containers have no children, so they keep their own path and value.
        segment = array(lower("key"))
        child_path = when(col("pos").isNull(), path).otherwise(concat(path, segment))
        for _ in range(depth):
            nodes_df = nodes_df.lateralJoin(children_df).select(
                *group_keys,
                child_path.alias("path"),
                coalesce("value", value).alias("node"),
            )
        grouped = nodes_df.groupBy(
            *group_keys, "path", json_text.kind(value).alias("kind")
        )
        counts_df = grouped.agg(count_if(~is_variant_null(value)).alias("values"))
        return counts_df.where(col("values") > 0)

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per record, with its file ``uri``, raw ``text`` and ``is_line`` flag."""
        ship_library(self.files.spark)
        scan_df = self._in_standard_json(self.scan_lines())
        text = col("text")
        lines_df = scan_df.where(~records.is_blank(text)).select("uri", text)
        lines_df = self.files.keep_chosen(lines_df).withColumn("is_line", lit(True))
        if not is_option_enabled(self.options, "multiline"):
            return lines_df

        first_lines_df = records.first_line_per_file(
            scan_df, when(json_text.looks_like_object(text), text)
        )
        documents_df = first_lines_df.where(
            ~json_text.is_single_object(json_text.parse(col("first")))
        )
        documents_df = self.keep(
            self.files.keep_chosen(documents_df.select("uri", "size_bytes"))
        )
        sizes = records.FileSizes.of(documents_df)
        if not sizes.files:
            return lines_df
        lines_df = join_file_metadata(lines_df, documents_df, sizes.files, "left_anti")
        doc_records_df = self._document_texts(documents_df, sizes)
        return lines_df.unionByName(
            self.keep(doc_records_df) if self._is_open else doc_records_df
        )

    def _document_texts(
        self, documents_df: DataFrame, sizes: records.FileSizes
    ) -> DataFrame:
        small_files_df, threshold, large_files = self.by_size
        contents_df = small_files_df.select(
            "uri", col("content").cast("string").alias("value")
        )
        if large_files and sizes.largest > threshold:
            reader = large_files.spark.read.format("text").option("wholetext", True)
            # The size filter prunes the listing to avoid reading a bulk JSON Lines export whole.
            in_range = col("_metadata.file_size").between(threshold + 1, sizes.largest)
            contents_df = contents_df.union(
                large_files.scan(reader, "json").where(in_range).select("uri", "value")
            )
        contents_df = join_file_metadata(
            contents_df, documents_df, sizes.files, "left_semi"
        )
        content = ltrim(self.decoded(col("value")), lit("\N{BYTE ORDER MARK}"))
        texts_df = self._in_standard_json(
            contents_df.withColumn("text", content)
        ).select("uri", "text")
        texts_df = texts_df.mapInArrow(_split_documents, "uri string, text string")
        return records.repartition_if_skewed(
            texts_df.withColumn("is_line", lit(False)), sizes
        )

    def _in_standard_json(self, df: DataFrame) -> DataFrame:
        """If lenient options are set, rewrite ``text`` as standard JSON and drop comment-only rows."""
        text = col("text")
        enabled_options = [
            n for n in LENIENT_JSON_OPTIONS if is_option_enabled(self.options, n)
        ]
        if not enabled_options:
            return df
        df = df.where(~json_text.is_only_comment(text, enabled_options))
        return df.withColumn(
            "text",
            with_pushdown_barrier(json_text.standardize_json(text, enabled_options)),
        )


def _decode_strings(texts: pa.Array) -> Iterator[str]:
    return (str(text.as_buffer(), errors="replace") for text in texts)


def _split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (uri, content[start:end])
        for batch in batches
        for uri, content in zip(
            _decode_strings(batch["uri"]), _decode_strings(batch["text"]), strict=True
        )
        for start, end in json_exact.find_record_spans(content)
    )
    for chunk in batched(rows, _RECORDS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), ["uri", "text"])


def scalar_type(kinds: Collection[str]) -> str:
    """Return the name of the common supertype of the given JSON scalar types."""
    if set(kinds) == {"bigint", "double"}:
        return "double"
    return next(iter(kinds)) if len(kinds) == 1 else "string"


def _iter_field_kinds(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, str]]:
    """Yield (path, JSON type) pairs from a schema that Spark merged without conflicts."""
    if isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _iter_field_kinds(data_type.elementType, (*path, None))
    elif isinstance(data_type, StructType) and data_type.fields:
        for field in data_type:
            yield from _iter_field_kinds(field.dataType, (*path, field.name.lower()))
    elif not isinstance(data_type, NullType):
        kind_by_type = {"struct": "object", "long": "bigint", "decimal": "double"}
        yield path, kind_by_type.get(data_type.typeName(), data_type.typeName())


class FieldTree:
    """A schema inference node holding the JSON types seen at one field path, and its children."""

    def __init__(self, field_kinds: Iterable[tuple[FieldPath, str]] = ()):
        self.kinds: set[str] = set()
        self.members: defaultdict[str | None, FieldTree] = defaultdict(FieldTree)
        for path, kind in field_kinds:
            node = self
            for name in path:
                node.kinds.add("array" if name is None else "object")
                node = node.members[name]
            node.kinds.add(kind)

    def as_struct(self, infer_scalars: bool) -> StructType:
        names = sorted(filter(None, self.members))
        return StructType(
            [StructField(n, self.members[n].data_type(infer_scalars)) for n in names]
        )

    def data_type(self, infer_scalars: bool) -> DataType:
        """Resolve the Spark type, preferring structs, then arrays, then scalars.

        Precedence ignores how often each type occurs. Values that do not match are rescued.
        """
        if struct_type := self.as_struct(infer_scalars):
            return struct_type
        if "array" in self.kinds:
            return ArrayType(self.members[None].data_type(infer_scalars))
        if "object" in self.kinds or not infer_scalars:
            return StringType()
        return TYPES_BY_NAME[scalar_type(self.kinds)]
