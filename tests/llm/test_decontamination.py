"""Benchmark items in documents. The questions are made up for the tests."""

import pytest

from cupel.llm.decontamination import MatchConfig, find_contamination, mark_contaminated
from cupel.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the bakery, where {1} takes {3} {4} from {5}. "
    "How much flour does {6} still have after meeting {1}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 12, 5, "kg", "Tom", "Tom")
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    random_text(1, 60),
    "name the red planet",
    "too short",
    None,
    "",
    "谁发明了造纸术呢",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_documents(spark, [*BENCHMARK_ITEMS, (0, ORIGINAL_QUESTION)]).toDF(
        "item_id", "text"
    )


def collect_contamination(spark, benchmark, passages, config=None):
    texts = [
        f"{random_text(100 + n, 40)} {text} {random_text(200 + n, 40)}"
        for n, text in enumerate(passages)
    ]
    rows = find_contamination(make_documents(spark, texts), benchmark, config).collect()
    return {
        row.id: (row.item_id, round(row.coverage, 2), row.reparameterised)
        for row in rows
    }


def test_tokenize_assigns_token_kinds():
    tokens = tokenize(["The 3.5km run", "", "Émile has twelve, OK?"])
    assert tokens.kinds.tolist() == [WORD, NUMBER, UNIT, WORD, NAME, WORD, NUMBER, WORD]
    assert tokens.owners.tolist() == [0] * 4 + [2] * 4


def test_matching_ignores_case_and_spacing(spark, benchmark):
    variants = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.title(),
        ORIGINAL_QUESTION.replace(" ", " |\n"),
    ]
    assert collect_contamination(spark, benchmark, variants) == dict.fromkeys(
        range(4), (0, 1.0, False)
    )


def test_reparameterised_matches_require_consistent_substitutions(spark, benchmark):
    variant = QUESTION_TEMPLATE.format(
        "Priya", "Wei", "1,250.5", "seven", "pounds", "Priya", "Priya"
    )
    other_variant = QUESTION_TEMPLATE.format("Olu", "Mia", 9, 9, "tons", "Olu", "Olu")
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Priya", "Wei", 30, 7, "pounds", "Olu", "Mia"
    )
    matches = collect_contamination(
        spark, benchmark, [variant, f"{variant} {other_variant}", inconsistent_variant]
    )
    assert matches == {0: (0, 1.0, True), 1: (0, 1.0, True)}


def test_partial_matches_insertions_and_short_items(spark, benchmark):
    words = random_text(1, 60).split()
    with_insertions = " ".join(
        f"{word} extra" if i % 10 == 9 else word for i, word in enumerate(words)
    )
    passages = [
        " ".join(words[5:18]),
        " ".join(words[5:17]),
        with_insertions,
        *BENCHMARK_ITEMS[2:4],
        BENCHMARK_ITEMS[6],
    ]
    assert collect_contamination(spark, benchmark, passages) == {
        0: (1, 0.22, False),
        2: (1, 1.0, False),
        3: (2, 1.0, False),
        5: (6, 1.0, False),
    }


def test_saturated_filter_does_not_affect_results(spark, benchmark):
    matches = collect_contamination(
        spark, benchmark, [ORIGINAL_QUESTION, "clean"], MatchConfig(max_filter_bytes=8)
    )
    assert matches == {0: (0, 1.0, False)}


def test_edge_case_rows(spark, benchmark):
    split_item_rows = [(4, "name the"), (5, "red planet")]
    rows = [
        (0, None),
        (1, ""),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (3, f"{random_text(9, 90_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, *split_item_rows, (None, ORIGINAL_QUESTION)])
    ).coalesce(1)
    marked_rows = collect_sorted_by_id(mark_contaminated(docs, benchmark))
    assert [row.n_items for row in marked_rows] == [0, 0, 1, 1, 1, 0, 0, 1]
    assert all(row.contaminated == (row.n_items > 0) for row in marked_rows)
    assert preserves_conflicting_columns(marked_rows)


def test_rows_with_duplicate_or_null_ids_are_marked_by_text(spark, benchmark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (ORIGINAL_QUESTION, random_text(7, 40))
    ]
    marked_rows = mark_contaminated(make_documents(spark, rows), benchmark).collect()
    assert len(marked_rows) == 4 and all(
        row.contaminated == (row.text == ORIGINAL_QUESTION) for row in marked_rows
    )


def test_empty_tables(spark, benchmark):
    assert mark_contaminated(make_documents(spark, []), benchmark).collect() == []
    result_df = mark_contaminated(
        make_documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
    )
    assert result_df.first().contaminated is False
