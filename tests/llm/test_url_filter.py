"""All URLs in this module are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sparrowmill.llm.policy import SITE_RULES
from sparrowmill.llm.url_filter import MiningSettings, classify_urls, mine_rules
from sparrowmill.sources.tables import create_literal_df
from tests.llm.corpus import collect_dicts, make_random_words, add_colliding_columns
from tests.support import assert_rows_equal


def make_labelled_urls_df(spark, rows):
    return create_literal_df(spark, rows, "url string, blocked boolean")


def test_longest_matching_site_rule_applies_and_edge_case_urls_are_allowed(spark):
    long_path = "/" + "a/" * 50_000
    expected = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/fr/#y",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x?\n://net/es/a://b\nc#d", "net", "/es/a://b\nc", "net/es/", "block"),
        ("http://É.net/fr", "É.net", "/fr", None, "allow"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "allow"),
        *[
            (url, "", "", None, "allow")
            for url in ("example.net/es/", "", "://", None, None)
        ],
    ]
    input_rows = [(url, "mine") for url, *_ in expected]
    pages_df = add_colliding_columns(
        create_literal_df(spark, input_rows, "url string, host string")
    )
    empty_rules_df = mine_rules(make_labelled_urls_df(spark, []))
    assert_rows_equal(
        classify_urls(pages_df, SITE_RULES, empty_rules_df).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert classify_urls(pages_df.limit(0), [], empty_rules_df).count() == 0


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    words = [
        "free",
        "prize",
        "news",
        "shop",
        "win",
        "cheap",
        "pills",
        "now",
        "blog",
        "scam",
    ]
    baskets = [
        frozenset(random.Random(number).sample(words, 4)) for number in range(700)
    ]
    blocked_itemsets = [{"scam"}, {"free", "prize"}, {"cheap", "pills", "now"}]
    rows = [
        (
            f"https://{'-'.join(sorted(basket))}/{number}",
            any(itemset <= basket for itemset in blocked_itemsets),
        )
        for number, basket in enumerate(baskets)
    ]
    strong_rules = {}
    for rule in (
        frozenset(rule) for size in (1, 2, 3) for rule in combinations(words, size)
    ):
        labels = [
            blocked
            for basket, (_, blocked) in zip(baskets, rows[:600])
            if rule <= basket
        ]
        if sum(labels) >= 3 and sum(labels) / (len(labels) + 1) >= 0.9:
            strong_rules[rule] = (
                sorted(f"host:{word}" for word in rule),
                sum(labels),
                sum(labels) / (len(labels) + 1),
            )
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, [*rows[:600], *rows[:1] * 300, (None, True), ("https://blog/", None)]
        )
    )
    minimal_rules = [
        row
        for rule, row in strong_rules.items()
        if not any(other < rule for other in strong_rules)
    ]
    assert_rows_equal(
        rules_df.selectExpr("sort_array(tokens)", "support", "confidence"),
        minimal_rules,
    )
    unseen_rows = [*rows[600:], ("https://scam.com/", False)]
    predictions = collect_dicts(
        classify_urls(make_labelled_urls_df(spark, unseen_rows), SITE_RULES, rules_df)
    )
    assert len(predictions) == len(unseen_rows) and all(
        (row["verdict"] == "block") == row["blocked"] for row in predictions
    )


def test_mining_avoids_combinatorial_explosion_with_many_shared_tokens(spark):
    base_url = "https://" + ".".join(make_random_words(60, 0))
    rows = [
        *[(f"{base_url}/{number}", True) for number in range(20)],
        ("https://fine.org/", False),
    ]
    assert (
        mine_rules(
            make_labelled_urls_df(spark, rows), MiningSettings(basket_tokens=8)
        ).count()
        == 60
    )


def test_mining_finds_jointly_predictive_tokens_in_long_urls(spark):
    template = "/".join(make_random_words(14, 0))
    groups = [
        (f"{template}/free/prize", 20, True),
        (template, 5, False),
        ("free", 40, False),
        ("prize", 40, False),
    ]
    rows = [
        (f"https://a.org/{path}/{number}", blocked)
        for path, count, blocked in groups
        for number in range(count)
    ]
    unseen_df = make_labelled_urls_df(
        spark, [("https://b.org/free/prize", True), ("https://b.org/free", False)]
    )
    predictions_df = classify_urls(
        unseen_df, [], mine_rules(make_labelled_urls_df(spark, rows))
    ).select("blocked", "verdict", "mined_rule")
    assert_rows_equal(
        predictions_df,
        [(True, "block", "path:free path:prize"), (False, "allow", None)],
    )


@pytest.mark.parametrize("basket_tokens", [0, 12])
def test_mined_rules_match_brute_force_for_short_and_long_urls(spark, basket_tokens):
    rng = random.Random(0)
    words = make_random_words(24, 0)
    rows = []
    url_counts = Counter()
    support = Counter()
    for number in range(400):
        basket = rng.sample(words, rng.randint(4, 18))
        blocked = (
            any(set(itemset) <= set(basket) for itemset in (words[:2], words[2:5]))
            or rng.random() < 0.6
        )
        rows.append((f"https://{'-'.join(basket)}/{number}", blocked))
        itemsets = [
            frozenset(rule) for size in (1, 2, 3) for rule in combinations(basket, size)
        ]
        url_counts.update(itemsets)
        support.update(itemsets * blocked)
    strong_rules = {
        rule
        for rule, count in support.items()
        if count >= 40 and count / (url_counts[rule] + 1) >= 0.9
    }
    minimal_rules = [
        (
            sorted(f"host:{word}" for word in rule),
            support[rule],
            support[rule] / (url_counts[rule] + 1),
        )
        for rule in strong_rules
        if not any(other < rule for other in strong_rules)
    ]
    rules_df = mine_rules(
        make_labelled_urls_df(spark, rows),
        MiningSettings(min_urls=40, basket_tokens=basket_tokens),
    )
    assert_rows_equal(
        rules_df.selectExpr("sort_array(tokens)", "support", "confidence"),
        minimal_rules,
    )
    assert {len(tokens) for tokens, *_ in minimal_rules} >= {2, 3}
