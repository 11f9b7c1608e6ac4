"""Compact reports that run each operator on a whole corpus with its production settings.

``data_dir`` contains the Parquet tables ``documents``, ``pages``, ``embeddings`` and ``benchmark``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from cupel.frames import create_local_df
from cupel.llm import language, pii, secret_scan, spans
from cupel.llm.bpe import Tokenizer
from cupel.llm.chunk_dedup import remove_duplicate_spans
from cupel.llm.decontamination import mark_contaminated
from cupel.llm.embedding_dedup import find_near_duplicate_vectors
from cupel.llm.html_text import extract_text
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.url_filter import ALLOW, BLOCK, apply_url_rules

URL_RULES = (
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the 25% split held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _filter_by_kind(spans_col: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))


def _count_by_kind(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    return [
        size(_filter_by_kind(spans_col, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII, revealing terms and a digest of the sanitised text."""
    kinds = [entity_type.name for entity_type in pii.PII_ENTITY_TYPES]
    entity_spans = concat(*(_filter_by_kind("spans", [kind]) for kind in kinds))
    return pii.redact_pii(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *_count_by_kind("spans", kinds),
        sha2(spans.listing(entity_spans), 256).alias("base_sha256"),
        spans.listing(
            concat(entity_spans, _filter_by_kind("spans", [pii.TERM_KIND]))
        ).alias("spans"),
        *_count_by_kind("spans", [pii.TERM_KIND]),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def report_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages each document shares with an earlier one, and its deduplicated text."""
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_spans(read(spark, data_dir, "documents")).select(
        "doc_id",
        (size("removed_spans") > 0).alias("has_duplicate"),
        "repeated_chars",
        removed_chars.cast("bigint").alias("removed_chars"),
        to_json("removed_spans").alias("removed_spans"),
        col("deduplicated").alias("text"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, detected by regex or by structural validation."""
    kinds = list(secret_scan.PATTERNS)
    pattern_findings = _filter_by_kind("secrets", kinds)
    return secret_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *_count_by_kind("secrets", kinds),
        sha2(spans.listing(pattern_findings), 256).alias("base_sha256"),
        spans.listing(col("secrets")).alias("spans"),
        (size("secrets") - size(pattern_findings)).cast("bigint").alias("n_confirmed"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def token_digests() -> list[Column]:
    """Return the token count and digests of the packed ``token_ids`` and ``decoded`` bytes."""
    return [
        expr("length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def report_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    decoded = Tokenizer.from_file(spark).round_trip(read(spark, data_dir, "documents"))
    return decoded.select("doc_id", *token_digests())


def report_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, excluding the held-out split from training."""
    docs = read(spark, data_dir, "documents")
    return language.identify_language(
        docs, language.fit(docs.filter(~is_held_out()))
    ).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or reparameterised."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "coverage", "reparameterised"
    )


def report_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's visible content, formatted as plain text."""
    return extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "text", length("text").cast("bigint").alias("n_chars")
    )


def report_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's longest matching rule in ``URL_RULES``. Unmatched URLs are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def report_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges (cosine similarity >= 0.9), its group and whether it is kept."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def report_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
