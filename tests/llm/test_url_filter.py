from __future__ import annotations

import random
from itertools import combinations

import pytest

from dunlake.llm.queries import URL_RULES
from dunlake.llm.url_filter import (
    MINED_RULE_SCHEMA,
    MANUAL_RULE_SCHEMA,
    classify_urls,
    mine_rules,
    url_tokens,
)
from dunlake.sources.records import from_records
from tests.llm.support import table
from tests.support import assert_rows_equal

# All URLs in this module are synthetic.
LABELLED_SCHEMA = "url string, unwanted boolean"


def test_longest_manual_rule_takes_precedence_over_mined_rules(spark):
    expected = [
        ("http://Shop.COM/a?b#c", "shop.com", "/a", "com/", "allow"),
        (
            "https://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?x=/en/", "example.com", "", None, "allow"),
        ("ftp://net/fr/x://y", "net", "/fr/x://y", "net/fr/", "block"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        ("http://casino.org/bonus", "casino.org", "/bonus", None, "block"),
        ("http://casino.org/hotel", "casino.org", "/hotel", None, "allow"),
        ("http://casino.com/bonus", "casino.com", "/bonus", "com/", "allow"),
        (
            f"http://{'a.' * 20_000}net/es/",
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    mined_rules_df = from_records(
        spark, [(["host:casino", "path:bonus"], 20, 0.9)], MINED_RULE_SCHEMA
    )
    urls_df = table(spark, [row[:1] for row in expected], "url string")
    classified_df = classify_urls(
        urls_df, from_records(spark, URL_RULES, MANUAL_RULE_SCHEMA), mined_rules_df
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "row"),
        [(*row, "extra") for row in expected],
    )


def brute_force_rules(labelled_df):
    labels_by_rule: dict[frozenset[str], list[bool]] = {}
    examples_df = (
        labelled_df.dropna(subset=["url", "unwanted"])
        .distinct()
        .select(url_tokens("url"), "unwanted")
    )
    for tokens, unwanted in examples_df.collect():
        for size in range(1, len(tokens) + 1):
            for rule in combinations(tokens, size):
                labels_by_rule.setdefault(frozenset(rule), []).append(unwanted)
    rule_stats = {
        rule: (sum(labels), sum(labels) / len(labels))
        for rule, labels in labels_by_rule.items()
    }
    strong_rules = {
        rule: (support, confidence)
        for rule, (support, confidence) in rule_stats.items()
        if support >= 10 and confidence >= 0.8
    }
    minimal_rules = {}
    for rule in sorted(strong_rules, key=len):
        if not any(other < rule for other in minimal_rules):
            minimal_rules[rule] = strong_rules[rule]
    return minimal_rules


def mine_rule_counts(labelled_df, **options):
    return {
        frozenset(tokens): tuple(stats)
        for tokens, *stats in mine_rules(labelled_df, **options).collect()
    }


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(None, True), ("http://free.org/bets", None)]
    for page in range(600):
        host = rng.choice(["free", "news", "spam", "shop"])
        topic = rng.choice(["bets", "books", "cars"])
        unwanted = host == "spam" or (host, topic) == ("free", "bets")
        rows.append(
            (f"http://{host}.org/{topic}/{page}", unwanted != (rng.random() < 0.05))
        )
    labelled_df = table(spark, rows + rows[:50], LABELLED_SCHEMA)

    expected = brute_force_rules(labelled_df)
    assert mine_rule_counts(labelled_df) == expected
    assert set(expected) == {
        frozenset(["host:spam"]),
        frozenset(["host:free", "path:bets"]),
    }


@pytest.mark.parametrize("basket_tokens", [2, 6])
def test_mines_rules_from_tokens_beyond_basket_size_limit(
    spark, spread_out, basket_tokens
):
    rng, rows = random.Random(2), []
    for page in range(400):
        words = set(rng.sample("abcdefghijklmnopqrst", rng.randrange(3, 15)))
        unwanted = any(set(rule) <= words for rule in ("ab", "cde", "fgh"))
        rows.append((f"http://x.org/{'/'.join(sorted(words))}/{page}", unwanted))
    labelled_df = table(spark, rows, LABELLED_SCHEMA)

    expected = brute_force_rules(labelled_df)
    assert frozenset(["path:f", "path:g", "path:h"]) in expected
    assert mine_rule_counts(labelled_df, basket_tokens=basket_tokens) == expected


def test_frequent_url_with_many_tokens_does_not_stall_mining(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rows = [(f"http://x.org/{path}/{page}", True) for page in range(20)]
    rows += [(f"http://x.org/{page}", False) for page in range(20)]
    assert {
        len(rule.tokens)
        for rule in mine_rules(table(spark, rows, LABELLED_SCHEMA)).collect()
    } == {1}


@pytest.mark.parametrize(("words", "basket_tokens"), [("abcd", 12), ("abcde", 2)])
def test_rule_length_is_not_capped(spark, words, basket_tokens):
    paths = [
        (words, True),
        *((subset, False) for subset in combinations(words, len(words) - 1)),
    ]
    rows = [
        (f"http://x.org/{'/'.join(path)}/{page}", unwanted)
        for path, unwanted in paths
        for page in range(12)
    ]
    rule = frozenset(f"path:{word}" for word in words)
    assert mine_rule_counts(
        table(spark, rows, LABELLED_SCHEMA), basket_tokens=basket_tokens
    ) == {rule: (12, 1.0)}


def test_many_co_occurring_uninformative_tokens_do_not_stall_mining(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    rows = [(f"http://x.org/{path}/{page}", page < 20) for page in range(40)]
    assert mine_rule_counts(table(spark, rows, LABELLED_SCHEMA)) == {}


def test_empty_tables(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert (
        classify_urls(
            empty_df, from_records(spark, [], MANUAL_RULE_SCHEMA), mine_rules(empty_df)
        ).collect()
        == []
    )
