"""Tests for span matching and replacement with column expressions, checked against Python regexes."""

import random
import re

from pyspark.sql.functions import col, lit, transform

from cupel.llm import spans
from tests.llm.corpus import collect_sorted_by_id, make_documents


def collect_masked_texts(docs):
    matches = spans.find_matches(col("text"), "x+")
    masks = transform(matches, lambda span: span.withField("replacement", lit("#")))
    masked_text = spans.bind(
        spans.sort_spans(masks),
        lambda sorted_spans: spans.replace(docs.text, sorted_spans),
    )
    return [row[1] for row in collect_sorted_by_id(docs.select("doc_id", masked_text))]


def test_replacement_preserves_unmatched_characters(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("xaé😀\0\ufeff\ufffe", k=n % 12)) for n in range(500)]
    assert collect_masked_texts(make_documents(spark, texts)) == [
        re.sub("x+", "#", text) for text in texts
    ]


def test_long_text_with_many_spans(spark):
    filler = "é" * 20
    assert collect_masked_texts(make_documents(spark, [f"{filler}x" * 200_000])) == [
        f"{filler}#" * 200_000
    ]


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # Deliberately invalid UTF-8: a lead byte with no continuation bytes.
    docs = (
        spark.range(1)
        .select("id", lit(b"a\xf0 x b").cast("string"))
        .toDF("doc_id", "text")
    )
    assert collect_masked_texts(docs) == ["a\ufffd # b"]
