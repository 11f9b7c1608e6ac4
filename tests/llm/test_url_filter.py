"""Filter cascades and URL rules. The hosts are made up for the tests."""

import random

import pyarrow as pa
import pytest

from cupel.errors import LimitExceededError
from cupel.frames import create_local_df
from cupel.llm.url_filter import build_cascade, apply_url_rules
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def make_pages(spark, urls):
    return with_conflicting_columns(make_documents(spark, urls).toDF("page_id", "url"))


def make_rules_df(spark, rules):
    rows = [dict(zip(("host", "path", "verdict"), rule, strict=True)) for rule in rules]
    return create_local_df(spark, rows, "host string, path string, verdict string")


def test_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("id", "string(id % 10000) AS key")
    cascade = build_cascade(
        universe_df.filter("id < 10000 AND id % 7 = 0"), universe_df, error_rate=0.2
    )
    is_member = cascade.contains(pa.array(map(str, range(10_000))))
    assert is_member.tolist() == [number % 7 == 0 for number in range(10_000)]
    assert len(cascade.levels) > 3


def test_build_cascade_raises_when_max_bytes_is_exceeded(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(LimitExceededError, match="max_bytes"):
        build_cascade(keys_df, keys_df, max_bytes=100)


def test_rules_match_brute_force_without_join_or_shuffle(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(0, 4)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    urls = [random_host_and_path() for _ in range(2000)]

    def match_brute_force(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return ("".join(best_rule), rules[best_rule]) if best_rule else (None, "allow")

    rules_df = make_rules_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    result_df = apply_url_rules(
        make_pages(spark, [f"http://{host}{path}?q=/" for host, path in urls]), rules_df
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert [(row.rule, row.verdict) for row in collect_sorted_by_id(result_df)] == [
        match_brute_force(*url) for url in urls
    ]


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("A.test", "/x", "allow"),
        ("a.test", "x", "block"),
        ("b.test", None, "block"),
    ]
    rules += [(None, "/", "block"), ("test", "/", None)]
    expected = {
        None: ("", "", None, "allow"),
        "a.test/x": ("", "", None, "allow"),
        "HTTP://É.A.Test/xY#f": ("É.a.test", "/xY", "a.test/x", "block"),
        "http://a.test/X": ("a.test", "/X", None, "allow"),
        "http://b.test?u=http://a.test/x": ("b.test", "", "b.test", "block"),
        "://"
        + "c." * 50_000
        + "b.test/": ("c." * 50_000 + "b.test", "/", "b.test", "block"),
    }
    rows = collect_sorted_by_id(
        apply_url_rules(make_pages(spark, [*expected] * 2), make_rules_df(spark, rules))
    )
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        *expected.values()
    ] * 2
    assert preserves_conflicting_columns(rows)


def test_empty_pages_or_rules(spark):
    rules_df = make_rules_df(spark, [("test", "/", "allow")])
    assert apply_url_rules(make_pages(spark, []), rules_df).collect() == []
    unmatched_df = apply_url_rules(
        make_pages(spark, ["http://a.test/"]), rules_df.limit(0), default="block"
    )
    assert unmatched_df.select("rule", "verdict").first() == (None, "block")
