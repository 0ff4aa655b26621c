"""Tests for URL rule mining and classification. All URLs are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, permutations

import pytest

from martwright.llm.queries import url_verdicts
from martwright.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    tokenize_url,
    generate_weak_labels,
)
from tests.llm.support import make_df, with_extra_columns
from tests.support.comparing import collect_sorted_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
URL_RULES = [
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "shop.net", "/en/"),
    ListedRule(BLOCK, "hop.net", "/en/x"),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled as spam if the host is `win.test` or the path contains both `free` and `pills`."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["win", "news", "shop", "wiki"])
        path = rng.sample(["free", "pills", *"abc"], 2)
        urls.append(
            (
                f"https://{host}.test/{'-'.join(path)}",
                host == "win" or set(path) == {"free", "pills"},
            )
        )
    return urls


@pytest.fixture
def no_rules(spark):
    return mine_rules(make_df(spark, [], LABELLED))


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    training_df = make_df(
        spark,
        [*make_labelled_urls(1, 600), (None, False), ("http://win.test/", None)],
        LABELLED,
    )
    mined_rules_df = mine_rules(
        with_extra_columns(training_df, "items", "tokens"),
        min_support=0.02,
        min_confidence=0.95,
    )

    tokenized_df = training_df.dropna(subset="blocked").select(
        tokenize_url("url"), "blocked"
    )
    baskets = [(set(tokens), blocked) for tokens, blocked in tokenized_df.collect()]
    expected = {}
    for size in (1, 2, 3):
        for itemset in map(
            frozenset,
            combinations(set().union(*(basket for basket, _ in baskets)), size),
        ):
            labels = [blocked for basket, blocked in baskets if itemset <= basket]
            meets_thresholds = sum(labels) >= max(
                0.02 * len(baskets), 0.95 * len(labels)
            )
            if meets_thresholds and not any(rule < itemset for rule in expected):
                expected[itemset] = (
                    sum(labels) / len(labels),
                    sum(labels) / len(baskets),
                )
    assert {
        frozenset(tokens): tuple(metrics)
        for tokens, *metrics in mined_rules_df.collect()
    } == expected
    assert set(expected) == {
        frozenset({"host:win"}),
        frozenset({"path:free", "path:pills"}),
    }

    long_path = "/".join(map("".join, permutations("stuvwxyz")))
    held_out = [
        *make_labelled_urls(2, 200),
        (f"http://x.test/{long_path}/pills_FREE", True),
    ]
    verdicts_df = classify_urls(
        make_df(spark, enumerate(url for url, _ in held_out), PAGES), [], mined_rules_df
    )
    predictions = [
        verdict == BLOCK
        for _, verdict in collect_sorted_rows(verdicts_df, "page_id", "verdict")
    ]
    assert predictions == [is_spam for _, is_spam in held_out]


def test_mines_rule_from_trailing_tokens_of_long_frequent_url(spark):
    long_url = "http://x.test/" + "/".join("w" * length for length in range(30))
    urls = [
        (f"{long_url}/free/pills", True),
        (f"{long_url}/free", False),
        (f"{long_url}/pills", False),
    ] * 10
    assert collect_sorted_rows(mine_rules(make_df(spark, urls, LABELLED))) == [
        (["path:free", "path:pills"], 1.0, 1 / 3)
    ]


def test_outlier_url_with_many_frequent_tokens_counts_toward_support(spark):
    words = list(map("".join, permutations("stuvwxyz", 4)))
    urls = [
        (f"://x/{word}", blocked)
        for word in (*words, "free", "pills")
        for blocked in (True, False)
    ] * 4
    urls += [("://x/free/pills", True)] * 3 + [
        (f"://x/{'/'.join(words)}/free/pills", True)
    ]
    mined_rules_df = mine_rules(
        make_df(spark, urls, LABELLED), min_support=0, min_count=4
    )
    assert collect_sorted_rows(mined_rules_df) == [
        (["path:free", "path:pills"], 1.0, 4 / len(urls))
    ]


def test_clean_urls_do_not_increase_support_threshold(spark):
    urls = [
        ("://x/free/pills", True),
        ("://x/win", True),
        ("://x/free", False),
        ("://x/pills", False),
    ] * 10
    urls += [("://x/rare", True)] * 9 + [("://x/news", False)] * 10_000
    mined_rules_df = mine_rules(make_df(spark, urls, LABELLED))
    assert collect_sorted_rows(mined_rules_df, "tokens") == [
        (["path:free", "path:pills"],),
        (["path:win"],),
    ]


def test_blocks_rare_spam_host_with_single_page(spark, tmp_path):
    cases = [("http://casino-win.test/", BLOCK), ("http://win.test/casino", ALLOW)]
    cases += [("http://poker.example.net/en/", ALLOW)]
    cases += [("http://news.test/", ALLOW), ("http://pills.test/", BLOCK)] * 6000
    make_df(spark, enumerate(url for url, _ in cases), PAGES).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = collect_sorted_rows(
        url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == [verdict for _, verdict in cases]


def test_longest_matching_listed_rule_takes_precedence(spark, no_rules):
    cases = {
        "HTTP://A.Shop.NET/en/X?q=/de#top": (
            "a.shop.net",
            "/en/X",
            "shop.net/en/",
            ALLOW,
        ),
        "http://shop.net/en/x": ("shop.net", "/en/x", "shop.net/en/", ALLOW),
        "http://myshop.net/en/": ("myshop.net", "/en/", "net/", BLOCK),
        "http://shop.net/EN/": ("shop.net", "/EN/", "net/", BLOCK),
        "http://shop.net?next=http://x.net/": ("shop.net", "", None, ALLOW),
        "http://É.net:80/a\nb": ("É.net:80", "/a\nb", None, ALLOW),
        "shop.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_extra_columns(
        make_df(spark, [*enumerate(cases)] * 2, PAGES),
        "host",
        "tokens",
        "verdict",
        "key",
    )
    actual = collect_sorted_rows(
        classify_urls(pages_df, URL_RULES, no_rules),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (page_id, *expected)
        for page_id, expected in enumerate(cases.values())
        for _ in range(2)
    ]


def test_listed_rule_overrides_mined_rule(spark):
    mined_rules_df = make_df(
        spark,
        [(["host:shop"], 1.0, 0.5)],
        "tokens array<string>, confidence double, support double",
    )
    pages_df = make_df(
        spark, [(1, "http://shop.net/en/"), (None, "http://shop.org/")], PAGES
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, URL_RULES, mined_rules_df), "page_id", "verdict"
    ) == [(None, BLOCK), (1, ALLOW)]


def test_weak_labels_use_listed_rules_and_host_keywords(spark):
    labels = {
        None: False,
        "http://a.net/": True,
        "http://a.org/casino": False,
        "http://big-casino.org/": True,
    }
    assert collect_sorted_rows(
        generate_weak_labels(
            make_df(spark, enumerate(labels), PAGES), URL_RULES, ["casino"]
        )
    ) == list(labels.items())


def test_empty_input_returns_no_rows(spark, no_rules):
    assert (
        collect_sorted_rows(
            classify_urls(make_df(spark, [], PAGES), URL_RULES, no_rules)
        )
        == []
    )
