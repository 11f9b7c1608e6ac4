"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input columns, regardless of their names, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from cupel.frames import materialize
from cupel.llm import language, reports, secret_scan
from cupel.llm.bpe import Tokenizer
from cupel.llm.decontamination import mark_contaminated
from cupel.llm.simhash import drop_near_duplicates


def _with_original_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into an ``original`` struct so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    A language label is not required, and duplicate rows are either all kept or all dropped.
    """
    model = language.fit(docs.filter(~reports.is_held_out()))
    classified_df = language.identify_language(_with_original_struct(docs), model)
    return classified_df.filter("NOT rejected").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id.

    Null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        _with_original_struct(docs), reports.read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("original.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    Rows without credentials, including those with null text, are unchanged.
    """
    redacted = col("original").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", length)
    row = when(size("secrets") > 0, redacted).otherwise(col("original"))
    return (
        secret_scan.scan(_with_original_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row, with ``token_ids`` as little-endian unsigned 32-bit integers.

    ``round_trip`` is true if decoding the ids reproduces the original text. Null text produces
    no tokens.
    """
    decoded_df = Tokenizer.from_file(spark).round_trip(docs.select("doc_id", "text"))
    matches_original = col("decoded") == coalesce("text", lit("")).cast("binary")
    return decoded_df.select(
        "doc_id",
        *reports.token_digests(),
        "token_ids",
        matches_original.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = reports.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
