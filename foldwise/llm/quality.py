"""Rule-based quality filtering: text metrics are computed once, and policies only test the stored failure bitmask.

Everything here is a Spark SQL expression. Computing the metrics needs no shuffle, and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_one_of
from foldwise.llm.documents import text_or_empty
from foldwise.llm.words import WHITESPACE_DELIMITED_WORD

REPEAT_WINDOW = 5
BULLETS = ("- ", "* ", "• ")

# Common English terms of personal abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "dimwit",
    "disgusting",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "lowlife",
    "moron",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "slut",
    "stupid",
    "trash",
    "twat",
    "vermin",
    "whore",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics that is true when a text fails. Persisted metrics depend on its ``bit``."""

    bit: int
    name: str
    fails_when: str


RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "repeated_lines", "2 * n_dup_lines > n_lines"),
    QualityRule(3, "symbols", "10 * n_symbols > n_words"),
    QualityRule(
        4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(5, "few_letters", "2 * n_letters < word_chars"),
    QualityRule(6, "shouting", "2 * n_capitals > n_letters"),
    # The vocabulary of prose grows at least with the square root of its length.
    QualityRule(7, "poor_vocabulary", "n_distinct_words < 1.5 * sqrt(n_words)"),
    QualityRule(8, "abusive", "n_insults >= 2 AND 1000 * n_insults >= 3 * n_words"),
    QualityRule(9, "trailing_ellipses", "10 * n_ellipsis_lines > 3 * n_lines"),
    QualityRule(10, "bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    QualityRule(11, "brief", "n_words < 50"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules to enforce. A text that fails any of them is rejected."""

    version: str
    rejects: tuple[str, ...]

    def extended(self, version: str, rejects: tuple[str, ...]) -> QualityPolicy:
        return QualityPolicy(version, self.rejects + rejects)

    def mask(self, rules: Sequence[QualityRule] = RULES) -> int:
        bits = {rule.name: 1 << rule.bit for rule in rules}
        for name in self.rejects:
            require_one_of("rule", name, bits)
        return sum({bits[name] for name in self.rejects})

    def keeps(self, rules: Sequence[QualityRule] = RULES) -> Column:
        """Return a predicate on ``failure_bits`` that is true for rows that pass this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask(rules)) == 0


MINIMAL = QualityPolicy("minimal-1", ("too_short", "repeated_passages"))
STANDARD = MINIMAL.extended(
    "standard-1",
    (
        "repeated_lines",
        "symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "poor_vocabulary",
        "abusive",
    ),
)
STRICT = STANDARD.extended("strict-1", ("trailing_ellipses", "bullet_list", "brief"))
POLICIES = (MINIMAL, STANDARD, STRICT)


def compute_quality_metrics(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full text, and ``failure_bits`` for each row.

    Words are whitespace-delimited and case-sensitive. A null or empty text has all-zero metrics and fails
    ``too_short``. Write the result once; any policy can then be applied to it without rereading the texts.
    """
    return _with_quality_metrics(documents, F.col("doc_id"), rules)


def filter_by_policy(
    documents: DataFrame,
    policy: QualityPolicy = STANDARD,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns."""
    metrics_df = _with_quality_metrics(
        documents, F.struct("*").alias("document"), rules
    )
    return metrics_df.filter(policy.keeps(rules)).select("document.*")


def ablate_rules(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = POLICIES,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Report the effect of toggling each rule individually in each policy. Empty input yields no rows.

    Returns:
        ``policy``, ``rule``, ``enforced``, ``n_failed`` (texts that fail the rule), ``n_kept`` (by the policy),
        ``n_kept_if_switched`` (with the rule disabled if it is enforced, otherwise enabled), and ``fails_with``,
        a bitmask of the other rules that fail on any of the same texts.
    """
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask(rules)).cast("bigint").alias("mask"),
            F.lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]
    bitmask_counts_df = (
        metrics_df.groupBy("failure_bits")
        .count()
        .select("*", F.inline(F.array(*policy_rule_pairs)))
    )
    failure_bits = F.col("failure_bits")
    policy_mask = F.col("mask")
    rule_bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(rule_bit) != 0

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return bitmask_counts_df.groupBy(
        "policy", "rule", (policy_mask.bitwiseAND(rule_bit) != 0).alias("enforced")
    ).agg(
        count_where(fails_rule).alias("n_failed"),
        count_where(failure_bits.bitwiseAND(policy_mask) == 0).alias("n_kept"),
        count_where(
            failure_bits.bitwiseAND(policy_mask.bitwiseXOR(rule_bit)) == 0
        ).alias("n_kept_if_switched"),
        F.bit_or(
            F.when(fails_rule, failure_bits.bitwiseXOR(rule_bit)).otherwise(0)
        ).alias("fails_with"),
    )


def _with_quality_metrics(
    documents: DataFrame, passthrough_col: Column, rules: Sequence[QualityRule]
) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    # The generator blocks Catalyst's predicate pushdown, so downstream filters cannot recompute the metrics.
    metrics_df = documents.select(
        passthrough_col, F.inline(F.array(_compute_text_metrics(text_or_empty())))
    )
    failure_flags = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn(
        "failure_bits", sum(failure_flags, F.lit(0).cast("bigint"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlining it in a lambda would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": F.length(text)
            - count_chars(r"[^\p{L}\p{M} ]")
            - _count_spaces(text),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_insults": F.regexp_count(
                text, F.lit(rf"(?i)\b(?=[a-z]{{4}})(?:{'|'.join(INSULTS)})s?\b")
            ),
            "n_lines": F.size(lines),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(F.ltrim(line), 1, 2).isin(*BULLETS)
                )
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WHITESPACE_DELIMITED_WORD), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _count_repeated_words(words: Column) -> Column:
    """Count the words that lie in a window found more than once. Hashes spare most texts the exact comparison."""
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == F.get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == F.get(sorted_ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = _let(
        _let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )
