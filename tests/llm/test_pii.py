"""Personal data and revealing terms. All addresses and numbers here are made up for the tests."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import nullif

from cupel.llm import pii
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_entities(text):
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def extract_entities(row):
    return sorted(tuple(span[:3]) for span in row.spans if span.kind != pii.TERM_KIND)


def test_entities_match_reference_patterns(spark):
    rng = random.Random(3)
    parts = [
        "a@b.co",
        "_x",
        "@",
        ".",
        "10.0.0.",
        "256",
        "007",
        "+1 (555) 010-",
        "99",
        " ",
        "-",
    ]
    parts += ["4111 1111 1111 1111", "378282246310005", "😀é", "\n", "99999999999", "+"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "0000000000001.2.3.4",
    ]
    rows = collect_sorted_by_id(pii.redact_pii(make_documents(spark, texts)))
    assert [extract_entities(row) for row in rows] == [
        reference_entities(text) for text in texts
    ]


def test_redacts_edge_case_rows_and_long_texts(spark):
    rows = [
        (0, "😀 write to ann@example.org or +1 555 010 0199."),
        (0, "😀 write to ann@example.org or +1 555 010 0199."),
        (1, None),
        (2, "call +378282246310005 now"),
        (3, "x" * 300_000 + " " + "1 " * 100_000 + "a@b" + ".c" * 50_000),
        (4, "10.0.0.1, " * 3000),
        (None, "nothing"),
    ]
    result_df = pii.redact_pii(with_conflicting_columns(make_documents(spark, rows)))
    redacted_rows = collect_sorted_by_id(result_df)
    assert [row.sanitised for row in redacted_rows] == [
        *["😀 write to [EMAIL] or [PHONE]."] * 2,
        "",
        "call [PHONE] now",
        "x" * 300_000 + " " + "1 " * 100_000 + "[EMAIL]",
        "[IP], " * 3000,
        "nothing",
    ]
    assert extract_entities(redacted_rows[3]) == [("card", 6, 21), ("phone", 5, 21)]
    assert preserves_conflicting_columns(redacted_rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [
        f"{random_text(n, 3)} the Cardiology zyzzyva ann@example.org" for n in range(3)
    ]
    pii_texts[0] += f" {random_text(9, 30)} cardiology"
    clean_texts = [f"the car and the carpet {random_text(n, 3)}" for n in range(10, 40)]
    duplicate_texts = ["the quokka bob@example.org"] * 5
    rows = collect_sorted_by_id(
        pii.redact_pii(make_documents(spark, pii_texts + clean_texts + duplicate_texts))
    )
    assert rows[1].sanitised == f"{random_text(1, 3)} the car* [REMOVED] [EMAIL]"
    assert rows[0].sanitised.endswith(f"{random_text(9, 30)} car*")
    assert [span.kind for span in rows[1].spans] == ["term", "term", "email"]
    assert [row.sanitised for row in rows[3:]] == clean_texts + [
        "the quokka [EMAIL]"
    ] * 5


def test_context_extends_past_numbers_and_other_entities(spark):
    card = "4111 1111 1111 1111"
    pii_texts = [
        f"far zyzzyva, 90210, u{n}@example.org, {card} of the quokka far"
        for n in range(3)
    ]
    clean_texts = [f"of the 90299 {random_text(n, 3)}" for n in range(30)]
    rows = collect_sorted_by_id(
        pii.redact_pii(make_documents(spark, pii_texts + clean_texts))
    )
    assert rows[0].sanitised == (
        "[REMOVED] [REMOVED], 902*, [EMAIL], [CARD] of the [REMOVED] [REMOVED]"
    )


@pytest.mark.parametrize("near", [3, 0])
def test_terms_are_counted_and_redacted_at_any_distance_from_entity(spark, near):
    fillers = [""] * near + ["and " * 25] * (4 - near)
    pii_texts = [
        f"{n} ann@example.org {filler}zyzzyva" for n, filler in enumerate(fillers)
    ]
    rows = collect_sorted_by_id(
        pii.redact_pii(make_documents(spark, pii_texts + ["and"] * 9996))
    )
    assert [row.sanitised for row in rows[:4]] == [
        f"{n} [EMAIL] {filler}[REMOVED]" for n, filler in enumerate(fillers)
    ]


def reference_sanitise(texts, policy):
    """Redact space-delimited texts by scoring every (email, term) pair, including generalised terms."""

    def generalise(term):
        return f"{term[:3]}*" if len(term) > 3 else None

    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.lower().split():
            for term in {word} if "@" in word else {word, generalise(word)} - {None}:
                inverted_index[term].add(doc_id)

    def discloses(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        if len({texts[doc_id] for doc_id in shared_doc_ids}) < policy.min_support:
            return False
        information_content = math.log2(len(texts) / len(inverted_index[entity]))
        return (
            1
            + math.log2(len(shared_doc_ids) / len(inverted_index[term]))
            / information_content
            >= policy.max_disclosure
        )

    def redact_word(word, text):
        if "@" in word:
            return "[EMAIL]"
        term = word.lower()
        disclosed_entities = [
            entity
            for entity in text.split()
            if "@" in entity and discloses(term, entity)
        ]
        if not disclosed_entities:
            return word
        can_generalise = generalise(term) and not any(
            discloses(generalise(term), entity) for entity in disclosed_entities
        )
        return generalise(term) if can_generalise else pii.REMOVED

    return [
        " ".join(redact_word(word, text) for word in text.split()) for text in texts
    ]


@pytest.mark.parametrize(
    "policy",
    [pii.RedactionPolicy(), pii.RedactionPolicy(max_disclosure=0.6, min_support=2)],
)
def test_redactions_match_brute_force(spark, policy):
    rng = random.Random(5)
    common_words = [*random_text(0, 30).split(), "carpet"]
    rare_words = [*random_text(1, 23).split(), "Cardiology"]
    texts = []
    for _ in range(300):
        words = rng.choices(common_words, k=60) + rng.sample(
            rare_words, rng.random() < 0.2
        )
        for n in rng.sample(range(len(rare_words)), rng.choice([0] * 7 + [1, 1, 3])):
            words += [f"u{n}@example.org"] + [rare_words[n]] * rng.choice(
                [0, 1, 1, 1, 2]
            )
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 2])
    expected = reference_sanitise(texts, policy)
    assert any(pii.REMOVED in text for text in expected)
    rows = collect_sorted_by_id(pii.redact_pii(make_documents(spark, texts), policy))
    assert [row.sanitised for row in rows] == expected


def test_max_disclosure_is_a_fraction_of_information_content(spark):
    # The entity is in 4 of 64 documents (4 bits). The term is in 8 and discloses 3 of those bits.
    texts = (
        [f"{random_text(n, 2)} rash measles" for n in range(4)]
        + ["rash"] * 4
        + ["fine"] * 56
    )
    entity_types = [pii.EntityType("disease", r"\bmeasles\b")]

    def redact_at_threshold(max_disclosure):
        policy = pii.RedactionPolicy(
            entity_types, max_disclosure, generalise=lambda term: nullif(term, term)
        )
        rows = collect_sorted_by_id(
            pii.redact_pii(make_documents(spark, texts), policy)
        )
        return rows[0].sanitised.split()[2:], rows[4].sanitised

    assert redact_at_threshold(0.74) == (["[REMOVED]", "[DISEASE]"], "rash")
    assert redact_at_threshold(0.76) == (["rash", "[DISEASE]"], "rash")


def test_empty_table(spark):
    assert pii.redact_pii(make_documents(spark, [])).collect() == []
