import random
from collections import Counter
from itertools import combinations, product

import pytest

from foldwise.llm.jobs import LISTED_URL_RULES
from foldwise.llm.url_filter import RuleMiner, classify_urls, url_tokens
from foldwise.sources.tables import create_small_dataframe
from tests.llm.samples import sort_rows, pages, prose

MINER = RuleMiner(min_count=8, min_confidence=0.95)


def make_labelled_urls(seed, count):
    """Yield synthetic URLs, labelled as blocked for casino hosts or paths containing both "free" and "pills"."""
    rng = random.Random(seed)
    for i in range(count):
        site = rng.choice(["news", "shop", "blog", "wiki", "big-casino", "casino-win"])
        words = rng.sample(["free", "pills", "garden", "books", "travel"], 2)
        is_blocked = "casino" in site or {*words} == {"free", "pills"}
        yield f"https://{site}.example.net/{'/'.join(words)}/{i}", is_blocked


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        *make_labelled_urls("training", 400),
        (None, True),
        ("https://news.example.net/unlabelled", None),
    ]
    return create_small_dataframe(
        spark, rows + rows[:50], "url string, blocked boolean"
    )


@pytest.fixture(scope="module")
def rules(labelled):
    return MINER.mine(labelled)


def brute_force_rules(labelled):
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in (
        labelled.dropna().distinct().select(url_tokens(), "blocked").collect()
    ):
        subsets = [
            subset
            for size in (1, 2, 3)
            for subset in combinations(sorted(tokens), size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    strong_rules = [
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 8 and count >= 0.95 * total_counts[tokens]
    ]
    return {
        tokens: blocked_counts[tokens]
        for tokens in strong_rules
        if not any({*other} < {*tokens} for other in strong_rules)
    }


def test_mined_rules_match_brute_force(labelled, rules):
    expected = brute_force_rules(labelled)
    assert {tuple(rule.tokens): rule.support for rule in rules.collect()} == expected
    assert {("host:casino",), ("path:free", "path:pills")} <= expected.keys()


def test_mines_rules_regardless_of_token_distance(spark):
    # Synthetic URLs that are blocked only when specific first, middle and last words co-occur.
    first_filler = "/".join("bcdefghijk")
    second_filler = "/".join("opqrstuvwx")
    rows = [
        (
            f"https://example.com/{start}/{first_filler}/{middle}/{second_filler}/{end}/{i}",
            start + middle + end == "amz",
        )
        for start, middle, end in product(["a", "aa"], ["m", "mm"], ["z", "zz"])
        for i in range(8)
    ]
    labelled = create_small_dataframe(spark, rows, "url string, blocked boolean")
    actual = {
        tuple(rule.tokens): rule.support for rule in MINER.mine(labelled).collect()
    }
    assert actual == brute_force_rules(labelled) == {("path:a", "path:m", "path:z"): 8}


def test_mines_rules_of_arbitrary_length(spark):
    # Synthetic URLs for every subset of seven words, blocked if they contain all of the first four or the last five.
    true_rules = ["abcd", "cdefg"]
    rows = [
        (
            f"https://example.com/{'/'.join(words)}/{i}",
            any({*rule} <= {*words} for rule in true_rules),
        )
        for size in range(8)
        for words in combinations("abcdefg", size)
        for i in range(2)
    ]
    rules_df = MINER.mine(
        create_small_dataframe(spark, rows, "url string, blocked boolean")
    )
    actual = {
        "".join(token.removeprefix("path:") for token in rule.tokens): rule.support
        for rule in rules_df.collect()
    }
    assert actual == {"abcd": 16, "cdefg": 8}
    classified_df = classify_urls(
        pages(spark, [(i, url, "") for i, (url, _) in enumerate(rows)]), [], rules_df
    )
    assert [
        row.verdict == "block" for row in classified_df.orderBy("page_id").collect()
    ] == [row[1] for row in rows]


def test_classifies_held_out_urls_correctly(spark, rules):
    urls, labels = zip(*make_labelled_urls("held out", 200))
    classified_df = classify_urls(
        pages(spark, [(i, url, "") for i, url in enumerate(urls)]), [], rules
    )
    assert (
        tuple(
            row.verdict == "block" for row in classified_df.orderBy("page_id").collect()
        )
        == labels
    )


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark, rules):
    cases = {
        "https://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.com/FR/": ("casino.com", "/FR/", None, "block"),
        "x://É.com/de/\nline": ("É.com", "/de/\nline", "com/de/", "block"),
        "casino.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 2
    classified_df = classify_urls(
        pages(spark, rows, ["host", "rule", "token"]), LISTED_URL_RULES, rules
    )
    verdicts = classified_df.select("host", "path", "rule", "verdict").collect()
    assert sort_rows(verdicts) == sort_rows([*cases.values()] * 2)


def test_support_counts_all_urls_with_identical_tokens(spark, labelled):
    skewed_rows = [
        (f"https://shop.example.net/free/pills/{i}", True) for i in range(1000, 3000)
    ]
    skewed_df = labelled.union(
        create_small_dataframe(spark, skewed_rows, labelled.schema)
    )
    actual = {
        tuple(rule.tokens): rule.support for rule in MINER.mine(skewed_df).collect()
    }
    assert actual == brute_force_rules(skewed_df)
    assert max(actual.values()) >= len(skewed_rows)


def test_mines_long_shared_path_without_truncation(spark):
    words = prose("long", 600).split()
    rows = [
        (f"https://spam.example.com/{'/'.join(words)}/{i}", True) for i in range(10)
    ]
    mined_rules = MINER.mine(
        create_small_dataframe(spark, rows, "url string, blocked boolean")
    ).collect()
    assert {f"path:{word}" for word in words} < {
        token for rule in mined_rules for token in rule.tokens
    }
