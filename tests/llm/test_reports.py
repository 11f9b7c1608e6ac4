"""Tests for the reports on the sample corpus, checked against reference implementations."""

import hashlib
import re
import struct
import zlib

import pytest
import tiktoken

from cupel.llm import bpe, reports, reports_sql
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_chunk_dedup import reference_chunk_dedup
from tests.llm.test_pii import REFERENCE_RULES, reference_entities
from tests.llm.test_simhash import reference_fingerprint
from tests.support import run_duckdb_query

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("()(AKIA[A-Z0-9]+)", 18),
    "hex": ("()([0-9a-f]+)", 16),
}


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return collect_sorted_by_id(reports.read(spark, sample_dir, "documents"))


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def listing(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_pii_report(spark, sample_dir, docs):
    for doc, row in zip(
        docs, collect_sorted_by_id(reports.report_pii(spark, sample_dir)), strict=True
    ):
        spans_by_kind = [
            [span for span in reference_entities(doc.text) if span[0] == kind]
            for kind in REFERENCE_RULES
        ]
        expected = listing(span for spans in spans_by_kind for span in spans)
        assert list(row[1:6]) == [*map(len, spans_by_kind), sha256(expected)]
        assert row.spans.startswith(expected)
        assert (row.sanitised_sha256 == sha256(doc.text)) == (not expected)


def test_secrets_report(spark, sample_dir, docs):
    for doc, row in zip(
        docs,
        collect_sorted_by_id(reports.report_secrets(spark, sample_dir)),
        strict=True,
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in REFERENCE_SECRET_RULES.items()
            for match in re.finditer(pattern, doc.text)
            if len(match[2]) >= min_length
        ]
        expected = listing(sorted(spans, key=lambda span: span[1]))
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_SECRET_RULES
        ]
        assert list(row[1:6]) == [*counts, sha256(expected), expected]


def test_duplicate_passages_report(spark, sample_dir, docs):
    rows = collect_sorted_by_id(reports.report_duplicate_passages(spark, sample_dir))
    assert [row.text for row in rows] == reference_chunk_dedup(
        [doc.text for doc in docs]
    )
    assert [row.removed_chars + len(row.text) for row in rows] == [
        len(doc.text) for doc in docs
    ]


def test_token_round_trip_report(spark, sample_dir, docs):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.read_ranks(),
        special_tokens={},
    )
    for doc, row in zip(
        docs,
        collect_sorted_by_id(reports.report_token_round_trip(spark, sample_dir)),
        strict=True,
    ):
        ids = encoding.encode_ordinary(doc.text)
        assert row[1:] == (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(doc.text),
        )


def test_language_report_on_held_out_documents(spark, sample_dir, docs):
    rows = collect_sorted_by_id(reports.report_languages(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % d.doc_id) % 4 == 2 for d in docs
    ]
    is_correct = [
        row.lang_pred == doc.lang
        for doc, row in zip(docs, rows, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)


def test_contamination_report(spark, sample_dir, docs):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    items = [row.text for row in reports.read(spark, sample_dir, "benchmark").collect()]
    short_ngrams, long_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (6, 13)
    )
    rows = collect_sorted_by_id(reports.report_contamination(spark, sample_dir))
    for doc, row in zip(docs, rows, strict=True):
        assert bool(extract_ngrams(doc.text, 13) & long_ngrams) <= row.contaminated
        assert row.contaminated <= bool(extract_ngrams(doc.text, 6) & short_ngrams)
    assert any(row.contaminated for row in rows)


def test_page_texts_report(spark, sample_dir):
    pages = collect_sorted_by_id(reports.read(spark, sample_dir, "pages"))
    for page, row in zip(
        pages,
        collect_sorted_by_id(reports.report_page_texts(spark, sample_dir)),
        strict=True,
    ):
        body_text = re.sub(r"<[^>]*(>|$)|&\w+;", " ", page.html.partition("<body>")[2])
        assert re.findall(r"\w+", row.text) == re.findall(r"\w+", body_text)


def test_url_verdicts_report(spark, sample_dir):
    expected = sorted(
        run_duckdb_query(sample_dir, reports_sql.URL_LONGEST_MATCH_SQL).fetchall()
    )
    assert [
        tuple(row)
        for row in collect_sorted_by_id(reports.report_url_verdicts(spark, sample_dir))
    ] == expected


def test_embedding_groups_report(spark, sample_dir):
    groups_df = reports.report_embedding_groups(spark, sample_dir)
    assert groups_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert groups_df.count() == reports.read(spark, sample_dir, "embeddings").count()


def test_simhash_groups_report(spark, sample_dir, docs):
    rows = collect_sorted_by_id(reports.report_simhash_groups(spark, sample_dir))
    assert [row.fingerprint for row in rows] == [
        f"{reference_fingerprint(d.text):016x}" for d in docs
    ]
    assert (
        len({row[1:] for row in rows})
        == len({row.fingerprint for row in rows})
        < len(rows)
    )
