"""Tests for SimHash fingerprints and ball hashing, checked against reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from cupel.frames import create_local_df
from cupel.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@given(st.text(alphabet="aBÉ \t\n\x0b\x1c\xa0😀", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint("again " * 200_000) == fingerprint("again again again")


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_star_edges_yield_same_components_as_all_pairs(spark, max_distance):
    rng, nodes = random.Random(5), {0, -1, -(2**63)}
    for _ in range(8):
        value = rng.getrandbits(64)
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            nodes.add(value - 2**63)
    nodes_df = create_local_df(spark, [{"node": node} for node in nodes], "node bigint")
    edges = find_near_duplicate_edges(nodes_df, max_distance).collect()
    reference_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in edges)
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, reference_edges)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    long_text = random_text(1, 3000)
    texts = [
        long_text,
        long_text.upper(),
        f"{long_text} and more",
        random_text(2, 50),
        None,
        "",
        " \n",
        "one",
        "One",
    ]
    texts += [long_text.replace(word, "edit") for word in long_text.split()[:20]]
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    reference_edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = reference_connected_components(ids, reference_edges)
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(make_documents(spark, texts))
        )
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == [
        (fingerprints[doc_id], min(expected[doc_id])) for doc_id in ids
    ]
    assert len({fingerprints[doc_id] for doc_id in expected[0]}) > 1


def test_keeps_one_document_per_group(spark):
    first_text = random_text(1, 80)
    second_text = random_text(2, 80)
    rows = [
        (7, first_text),
        (3, first_text),
        (3, first_text),
        (5, second_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        3,
        5,
        8,
        None,
    ]
    assert preserves_conflicting_columns(deduplicated_df.collect())


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    a, b, c = (random_text(n, 80) for n in range(3))
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (None, c.upper())]
    deduplicated_rows = collect_sorted_by_id(
        drop_near_duplicates(make_documents(spark, [*rows, (3, None), (3, "")]))
    )
    actual = [(row.doc_id, (row.text or "").lower()) for row in deduplicated_rows]
    assert actual == [(1, a), (2, b), (3, ""), (None, c)]


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
