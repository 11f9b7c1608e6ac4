"""Information-theoretic sanitisation of PII, based on Sánchez and Batet (2016).

Regexes detect the protected entities. Masking them is not enough if a term occurs almost only in
texts with the same entity, because the term can then be used to re-identify it. Of N documents, let
n(e) mention the entity, n(t) contain the term and n(e, t) contain both, at any distance. The entity
carries log(N / n(e)) bits, and the term discloses log(N n(e, t) / (n(e) n(t))) of them.

Everything here is a built-in DataFrame operation: no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    format_string,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from cupel.frames import materialize
from cupel.llm import spans
from cupel.llm.workers import text_or_empty
from cupel.session import apply_defaults, unique_suffix

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REMOVED = "[REMOVED]"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class EntityType:
    """A PII type. Only texts that match the cheap ``hint`` prefilter are searched for ``pattern``.

    Matches that fail ``valid`` are dropped. Matches with equal ``identity`` are the same entity.
    """

    name: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and the stack shallow on very long runs of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9][0-9 -]{12}",
        _is_card_number,
        _extract_digits,
    ),
    EntityType(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
)


def first_letters(term: Column) -> Column:
    """Generalise a term to its prefix (``90210`` to ``902*``). Null if under four characters."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to redact and the disclosure thresholds for co-occurring terms.

    A term is revealing if it discloses at least ``max_disclosure`` of an entity's information and
    appears unmasked anywhere in at least ``min_support`` distinct texts that mention it. Below
    that support, every rare word would look revealing by chance. ``generalise`` returns a
    lower-case term's generalised form, or null if it has none.
    """

    kinds: Sequence[EntityType] = PII_ENTITY_TYPES
    max_disclosure: float = 0.9
    min_support: int = 3
    generalise: Callable[[Column], Column] = first_letters


def redact_pii(
    docs: DataFrame, policy: RedactionPolicy | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add ``spans`` (kind, start, end, replacement; sorted by start) and the ``sanitised`` text.

    Entities are masked. A term that reveals one of a document's entities is generalised throughout
    that document, or removed if its generalised form is also revealing. Documents without an entity
    are unchanged and never shuffled; a null text yields no spans and an empty string. Duplicate
    rows count towards document frequency but not support, and get the same result.
    """
    policy = policy or RedactionPolicy()
    apply_defaults(docs.sparkSession)
    text = text_or_empty(text_col)
    mentions_col, digest_col, edits_col, sorted_spans_col = (
        f"_{unique_suffix()}" for _ in range(4)
    )
    scanned_docs = docs.withColumn(mentions_col, _find_mentions(text, policy))
    pii_docs = materialize(
        scanned_docs.filter(size(mentions_col) > 0).withColumn(digest_col, md5(text))
    )
    clean_docs = scanned_docs.filter(size(mentions_col) == 0).withColumns(
        {"spans": array().cast(SPANS_TYPE), "sanitised": text}
    )

    pii_texts = pii_docs.select(digest_col, text, mentions_col).toDF(
        "digest", "text", "mentions"
    )
    entities = materialize(_frequent_entities(pii_texts, policy))
    forms = materialize(
        _frequent_forms(docs.select(text.alias("text")), pii_texts, entities, policy)
    )
    num_docs = docs.count()
    # Prune common forms early: the co-occurrence count is at most the entity's document frequency.
    pairs = entities.join(forms, "digest").filter(
        _is_revealing(col("with_entity"), num_docs, policy)
    )
    revealing_forms = materialize(_find_revealing_forms(pairs, num_docs, policy))
    replacement_maps = materialize(
        _build_replacement_maps(pairs, revealing_forms, policy)
    ).toDF(digest_col, edits_col)

    all_spans = concat(
        _mask_spans(col(mentions_col)), _term_spans(text, col(edits_col))
    )
    reported_spans = F.filter(
        sorted_spans_col,
        lambda span: (span["kind"] != TERM_KIND) | (span["end"] > span["reach"]),
    )
    redacted_docs = (
        pii_docs.join(replacement_maps, digest_col, "left")
        .withColumn(sorted_spans_col, spans.sort_spans(all_spans))
        .withColumns(
            {
                "spans": transform(
                    reported_spans, lambda span: span.dropFields("reach")
                ),
                "sanitised": spans.replace(text, col(sorted_spans_col)),
            }
        )
    )
    return clean_docs.drop(mentions_col).unionByName(
        redacted_docs.drop(mentions_col, digest_col, edits_col, sorted_spans_col)
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)


def _normalize_terms(terms: Column) -> Column:
    return transform(array_distinct(terms), lambda term: lower(term))


def _expand_with_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    """Return the terms followed by their generalised forms, deduplicated."""

    def expand(bound_terms: Column) -> Column:
        broader_terms = array_distinct(
            transform(bound_terms, lambda term: policy.generalise(term))
        )
        return array_union(bound_terms, array_compact(broader_terms))

    return spans.bind(terms, expand)


def _find_mentions(text: Column, policy: RedactionPolicy) -> Column:
    """Return the span and entity key of every valid match."""

    def find_by_type(entity_type: EntityType) -> Column:
        def to_mention(match: Column) -> Column:
            return struct(
                lit(entity_type.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                concat(
                    lit(f"{entity_type.name}:"), entity_type.identity(match["value"])
                ).alias("entity"),
            )

        valid_matches = F.filter(
            spans.find_matches(text, entity_type.pattern),
            lambda match: entity_type.valid(match["value"]),
        )
        return when(
            text.rlike(entity_type.hint), transform(valid_matches, to_mention)
        ).otherwise(array())

    return concat(*map(find_by_type, policy.kinds))


def _unmasked_terms(text: Column, mentions: Column) -> Column:
    """Return the distinct lower-cased terms outside the masked spans."""
    gaps = spans.bind(
        spans.sort_spans(mentions), lambda sorted_spans: spans.gaps(text, sorted_spans)
    )
    return array_distinct(_normalize_terms(_extract_terms(array_join(gaps, " "))))


def _frequent_entities(pii_texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Count ``copies`` and document frequency (``with_entity``) per distinct text and ``entity``.

    Entities in fewer than ``min_support`` distinct texts are pruned: their pairs cannot qualify.
    """
    mention_counts = materialize(
        pii_texts.select(
            "digest", explode(array_distinct("mentions.entity")).alias("entity")
        )
        .groupBy("digest", "entity")
        .agg(count("*").alias("copies"))
    )
    frequent_entities = (
        mention_counts.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), count("*").alias("support"))
        .filter(col("support") >= policy.min_support)
    )
    # Spark only splits a skewed partition if both sides of the join come from a plain shuffle.
    return mention_counts.join(materialize(frequent_entities.drop("support")), "entity")


def _frequent_forms(
    corpus: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each unmasked ``form`` of each distinct text in ``entities``.

    ``with_form`` is its document frequency, and ``is_term`` is false if it is only a generalisation.
    Forms in fewer than ``min_support`` of these texts are pruned: their pairs cannot qualify.
    """
    terms = materialize(
        pii_texts.dropDuplicates(["digest"])
        .join(entities, "digest", "left_semi")
        .select("digest", _unmasked_terms(col("text"), col("mentions")).alias("terms"))
    )
    text_forms = (
        terms.withColumn("size", size("terms"))
        .select(
            "digest",
            "size",
            posexplode(_expand_with_broader_terms(col("terms"), policy)).alias(
                "at", "form"
            ),
        )
        .select("digest", "form", (col("at") < col("size")).alias("is_term"))
    )
    frequent_forms = (
        text_forms.groupBy("form").count().filter(col("count") >= policy.min_support)
    )
    doc_frequencies = (
        corpus.select(
            explode(
                _expand_with_broader_terms(
                    _normalize_terms(_extract_terms(col("text"))), policy
                )
            ).alias("form")
        )
        .groupBy("form")
        .agg(count("*").alias("with_form"))
        .filter(col("with_form") >= policy.min_support)
        .join(materialize(frequent_forms.select("form")), "form", "left_semi")
    )
    return text_forms.join(materialize(doc_frequencies), "form")


def _is_revealing(
    cooccurrences: Column, num_docs: int, policy: RedactionPolicy
) -> Column:
    """Check whether a form reaches ``max_disclosure`` at the given document co-occurrence count."""
    entity_bits = log2(lit(num_docs) / col("with_entity"))
    disclosed_bits = entity_bits + log2(cooccurrences / col("with_form"))
    return try_divide(disclosed_bits, entity_bits) >= policy.max_disclosure


def _find_revealing_forms(
    pairs: DataFrame, num_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return the (``entity``, ``form``) pairs that meet the support and disclosure thresholds."""
    return (
        pairs.groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("support"))
        .filter(col("support") >= policy.min_support)
        .filter(_is_revealing(col("with_both"), num_docs, policy))
        .select("entity", "form")
    )


def _build_replacement_maps(
    pairs: DataFrame, revealing_forms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Build a term-to-replacement map for each text that contains revealing terms."""
    revealing_terms = revealing_forms.select("entity", col("form").alias("term"))
    revealing_broader_terms = revealing_forms.select(
        "entity", col("form").alias("broader"), "form"
    )
    safe_form = when(count("form") == 0, col("broader"))
    return (
        pairs.filter("is_term")
        .select("digest", "entity", col("form").alias("term"))
        .join(revealing_terms, ["entity", "term"], "left_semi")
        .withColumn("broader", policy.generalise(col("term")))
        .join(revealing_broader_terms, ["entity", "broader"], "left")
        .groupBy("digest", "term", "broader")
        .agg(coalesce(safe_form, lit(REMOVED)).alias("replacement"))
        .groupBy("digest")
        .agg(
            map_from_entries(collect_list(struct("term", "replacement"))).alias("edits")
        )
    )


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    offsets = match["start"].alias("start"), match["end"].alias("end")
    return struct(kind.alias("kind"), *offsets, replacement.alias("replacement"))


def _mask_spans(mentions: Column) -> Column:
    return transform(
        mentions,
        lambda mention: _make_span(
            mention["kind"], mention, format_string("[%s]", upper(mention["kind"]))
        ),
    )


def _term_spans(text: Column, replacements: Column) -> Column:
    all_spans = transform(
        spans.find_matches(text, TERM_PATTERN),
        lambda term: _make_span(
            lit(TERM_KIND), term, try_element_at(replacements, lower(term["value"]))
        ),
    )
    spans_to_replace = F.filter(all_spans, lambda span: span["replacement"].isNotNull())
    return when(replacements.isNotNull(), spans_to_replace).otherwise(array())
