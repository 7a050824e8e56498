import re
from collections import Counter

import pytest

from foldwise.llm import quality
from foldwise.llm.quality import (
    MINIMAL,
    POLICIES,
    RULES,
    STANDARD,
    QualityPolicy,
    QualityRule,
)
from foldwise.sources.workspace import materialize
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    split_on_whitespace,
)
from tests.support import get_physical_plan

CLEAN_TEXT = prose("clean", 80)
# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": "only three words",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nagain" * 4,
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(str(1000 + i) for i in range(80)),
    "shouting": CLEAN_TEXT.upper(),
    "poor_vocabulary": " ".join(
        word for word in CLEAN_TEXT.split()[:8] for _ in range(5)
    ),
    "abusive": f"{CLEAN_TEXT} you Idiot, you pathetic moron",
    "trailing_ellipses": f"{CLEAN_TEXT}...",
    "bullet_list": "\n".join(f"- {prose(line, 9)}" for line in range(9)),
    "brief": prose("brief", 20),
}


def measure(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        quality.compute_quality_metrics(
            documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
        )
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *(prose(seed, 3 * seed, n_kinds=3) for seed in range(25)),
        "a a a a a a",
        "x\n \n \nx\r\nx\nX",
        *LOW_QUALITY_TEXTS.values(),
    ]
    rows = [*enumerate([*texts, prose("long", 50_000, n_kinds=12)]), *EDGE_CASE_ROWS]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, rows, ["n_words", "failure_bits"])
    )
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, *measure(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))


def test_each_rule_sets_its_own_bit(ledger):
    bits = dict(ledger.select("doc_id", "failure_bits").collect())
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert (
        all(bits[doc_id] >> rule.bit & 1 for doc_id, rule in enumerate(RULES))
        and bits[len(RULES)] == 0
    )


def test_ablation_counts_match_toggling_each_rule(ledger):
    failure_bits = [row.failure_bits for row in ledger.collect()]
    policies = {policy.version: policy for policy in POLICIES}
    rows = quality.ablate_rules(ledger).collect()
    assert len(rows) == len(POLICIES) * len(RULES)
    for row in rows:
        policy = policies[row.policy]
        toggled = QualityPolicy("switched", tuple({*policy.rejects} ^ {row.rule}))
        kept_counts = [
            sum(not bits & variant.mask() for bits in failure_bits)
            for variant in (policy, toggled)
        ]
        assert (row.enforced, row.n_kept, row.n_kept_if_switched) == (
            row.rule in policy.rejects,
            *kept_counts,
        )


def test_filter_by_policy_returns_passing_rows_unchanged(spark):
    df = documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (2, LOW_QUALITY_TEXTS["shouting"]),
            *EDGE_CASE_ROWS,
        ],
        ["n_words", "document"],
    )
    assert (
        quality.filter_by_policy(df, STANDARD).collect()
        == [(1, CLEAN_TEXT, "n_words", "document")] * 2
    )
    assert [row.doc_id for row in quality.filter_by_policy(df, MINIMAL).collect()] == [
        1,
        1,
        2,
    ]


def test_rejects_unknown_rules_and_duplicate_bits(spark):
    with pytest.raises(ValueError, match="Unknown rule"):
        QualityPolicy("new", ("tidy",)).mask()
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            documents(spark, []), [*RULES, QualityRule(0, "long", "n_words > 9")]
        )
