"""Tests for content-defined chunking and chunk-level deduplication."""

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.characters import code_points
from cupel.llm.chunk_dedup import (
    GEAR,
    ChunkingConfig,
    find_chunk_boundaries,
    gear_hashes,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def split_into_chunks(text, chunking=None):
    boundaries = [
        0,
        *find_chunk_boundaries(code_points(text), chunking or ChunkingConfig()),
    ]
    return [text[start:end] for start, end in pairwise(boundaries)]


def reference_chunk_dedup(texts):
    seen, results = set(), []
    for doc_chunks in (split_into_chunks(text or "") for text in texts):
        deduplicated = duplicate_span = ""
        for chunk in [*doc_chunks, ""]:
            if chunk in seen:
                duplicate_span += chunk
            else:
                deduplicated = (
                    deduplicated
                    + (
                        duplicate_span
                        if len(duplicate_span) < ChunkingConfig.min_span
                        else ""
                    )
                    + chunk
                )
                duplicate_span = ""
        seen.update(doc_chunks)
        results.append(deduplicated)
    return results


@given(st.text(max_size=80))
def test_gear_hashes_match_sequential_rolling_hash(text):
    expected, rolling_hash = [], 0
    for character in text:
        rolling_hash = (
            2 * rolling_hash + int(GEAR[ord(character) % len(GEAR)])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(code_points(text)).tolist() == expected


@given(st.text(alphabet="ab 😀", max_size=300), st.integers(1, 12))
def test_chunks_cover_text_within_size_limit(text, horizon):
    chunks = split_into_chunks(text, ChunkingConfig(horizon, max_chunk=20))
    assert "".join(chunks) == text
    assert all(0 < len(chunk) <= 20 for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(1, 2000)
    assert (
        len(
            set(split_into_chunks(f"{text[:5000]}new{text[5000:]}"))
            - set(split_into_chunks(text))
        )
        <= 3
    )


def test_chunk_boundaries_do_not_split_words():
    text = random_text(1, 2000)
    assert [
        word for chunk in split_into_chunks(text) for word in chunk.split()
    ] == text.split()


def test_periodic_text_chunking_is_independent_of_offset():
    early_chunk, late_chunk = (
        split_into_chunks(f"{random_text(n, n)} {'again ' * 40}")[-3] for n in (10, 17)
    )
    assert early_chunk == late_chunk and len(early_chunk) == 5 * len("again ")


def test_removes_fifty_word_duplicates_from_all_but_first_document(spark):
    texts = [
        f"{random_text(1000 + 2 * n + copy, 20 + copy)} {random_text(n, 51)} {random_text(5000 + 2 * n + copy, 30)}"
        for n in range(150)
        for copy in range(2)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 5000,
        "a" * 5000,
        random_text(77_777, 60_000),
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_spans(with_conflicting_columns(make_documents(spark, texts)))
    )
    deduplicated = [row.deduplicated for row in rows]
    assert deduplicated == reference_chunk_dedup(texts)
    assert [bool(row.removed_spans) for row in rows[:300]] == [False, True] * 150
    assert (
        rows[0].repeated_chars
        == rows[1].repeated_chars
        == len(texts[1]) - len(deduplicated[1])
    )
    assert preserves_conflicting_columns(rows)


def test_within_document_deduplication_is_opt_in(spark):
    text = f"{random_text(1, 100)} {random_text(2, 10)} {random_text(1, 100)}"
    docs = make_documents(spark, [text])
    assert remove_duplicate_spans(docs).first().deduplicated == text
    deduplicated = (
        remove_duplicate_spans(docs, ChunkingConfig(within_documents=True))
        .first()
        .deduplicated
    )
    assert deduplicated.startswith(f"{random_text(1, 100)} {random_text(2, 10)}")
    assert deduplicated.count(random_text(1, 100)[300:320]) == 1


def test_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 100)
    rows = collect_sorted_by_id(
        remove_duplicate_spans(
            make_documents(spark, [(n, text) for n in (1, 1, 2, 2, None)])
        )
    )
    assert [row.deduplicated for row in rows] == [text, text, "", "", text]


def test_spans_do_not_apply_to_other_texts_with_same_id(spark):
    duplicate_text = random_text(1, 100)
    unique_text = random_text(2, 100)
    rows = remove_duplicate_spans(
        make_documents(
            spark, [(1, duplicate_text), (2, duplicate_text), (2, unique_text)]
        )
    ).collect()
    actual = {(row.doc_id, row.text): row.deduplicated for row in rows}
    assert actual == {
        (1, duplicate_text): duplicate_text,
        (2, duplicate_text): "",
        (2, unique_text): unique_text,
    }


def test_empty_table(spark):
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []
