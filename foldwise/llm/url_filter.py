"""Classifies URLs by allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

A mined rule blocks any URL that contains all of its tokens. FP-growth generates short candidate itemsets that are
frequent among blocked URLs, and those that meet the confidence threshold over all labelled URLs become rules. The
rest are extended one token at a time until no candidate can still become a rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_one_of
from foldwise.llm.documents import text_or_empty
from foldwise.llm.rows import repartition_work_items
from foldwise.llm.urls import extract_host, extract_path, extract_query
from foldwise.operators.lookup import lookup_join
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so URLs with more tokens are split into several baskets.
BASKET_TOKENS = 9
# Every combination of this many tokens from a URL shares a basket. Longer itemsets are grown from these seeds.
_SEED_TOKENS = 3
_RULES_SCHEMA = "tokens array<string>, anchor string, support bigint, confidence double"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class RuleMiner:
    """Mines rules that meet ``min_confidence``, and both ``min_support`` and ``min_count`` among blocked URLs."""

    min_support: float = 0.001
    min_count: int = 5
    min_confidence: float = 0.9

    def mine(self, labelled: DataFrame) -> DataFrame:
        """Mine rules from all ``url`` and ``blocked`` rows, after dropping null labels and duplicates.

        Each rule has its sorted ``tokens``, the rarest of them as ``anchor``, its ``support`` in blocked URLs, and its
        ``confidence``. A rule is dropped as redundant if a proper subset of its tokens is already a rule. The search
        is exhaustive, regardless of rule length or the distance between tokens in a URL.
        """
        deduplicated = (
            labelled.select(text_or_empty("url").alias("url"), "blocked")
            .dropna()
            .distinct()
        )
        examples = materialize(deduplicated.withColumn("url_tokens", url_tokens()))
        n_blocked = examples.filter("blocked").count()
        min_support_count = max(self.min_count, ceil(self.min_support * n_blocked), 1)
        tokens = materialize(
            _count_tokens(examples).filter(F.col("support") >= min_support_count)
        )
        baskets = materialize(
            self._baskets(examples.filter("blocked"), tokens, min_support_count)
        )
        n_baskets = baskets.count()
        if not n_baskets:
            return create_small_dataframe(labelled.sparkSession, [], _RULES_SCHEMA)

        def score_candidates(candidates: DataFrame) -> DataFrame:
            stats = (
                _match_rules(examples, _assign_anchors(candidates, tokens))
                .groupBy("rule.tokens", "rule.anchor")
                .agg(
                    F.count_if("blocked").alias("support"),
                    F.avg(F.col("blocked").cast("int")).alias("confidence"),
                    F.count_if(~F.col("blocked")).alias("n_allowed"),
                )
            )
            return materialize(stats.filter(F.col("support") >= min_support_count))

        frequent = (
            FPGrowth(minSupport=(min_support_count - 0.5) / n_baskets)
            .fit(baskets)
            .freqItemsets
        )
        seeds = frequent.filter(F.size("items") <= _SEED_TOKENS).select(
            F.sort_array("items").alias("tokens")
        )
        scored = score_candidates(seeds)
        is_low_confidence = F.col("confidence") < self.min_confidence
        previous_level = scored.filter(
            is_low_confidence & (F.size("tokens") == _SEED_TOKENS - 1)
        )
        current_level = scored.filter(F.size("tokens") == _SEED_TOKENS)
        while not (
            frontier := _prune_itemsets(
                current_level.filter(is_low_confidence), previous_level
            )
        ).isEmpty():
            previous_level = frontier
            current_level = score_candidates(_generate_candidates(frontier))
            scored = scored.unionByName(current_level)
        rules = materialize(scored.filter(~is_low_confidence).drop("n_allowed"))
        rules_as_urls = rules.select(
            F.array_join("tokens", " ").alias("url"),
            F.col("tokens").alias("url_tokens"),
        )
        redundant = _match_rules(rules_as_urls, rules).filter(
            F.size("rule.tokens") < F.size("url_tokens")
        )
        return materialize(
            rules.join(
                redundant.select(F.col("url_tokens").alias("tokens")),
                "tokens",
                "left_anti",
            )
        )

    def _baskets(
        self, blocked: DataFrame, frequent_tokens: DataFrame, min_support_count: int
    ) -> DataFrame:
        """Build baskets of ``items`` so that any three tokens of a URL that could be in a rule share a basket.

        Infrequent tokens cannot be in a rule. A token that is a rule by itself cannot be in a longer one, so it gets
        its own basket. The rest are split into chunks, with one basket per combination of three chunks (just one for
        most URLs). Overlapping baskets make FP-growth overcount, which adds candidates but never loses any.

        URLs with the same tokens are chunked only once, and a long URL's combinations are spread across all tasks.
        Copies of a basket are capped at ``min_support_count``, which already makes all its subsets frequent.
        """
        exploded = blocked.select("url", F.explode("url_tokens").alias("token"))
        exploded = lookup_join(
            exploded, frequent_tokens, ["token"], spread_by="url"
        ).dropna(subset="support")
        single_token_rule = F.when(
            F.col("support") / F.col("count") >= self.min_confidence, F.col("token")
        )
        per_url = exploded.groupBy("url", single_token_rule).agg(
            F.sort_array(F.collect_list("token")).alias("tokens")
        )
        initial_columns = {"chunk": F.lit(-1), "items": F.array().cast("array<string>")}
        baskets = per_url.groupBy("tokens").count().withColumns(initial_columns)

        chunk_size = BASKET_TOKENS // _SEED_TOKENS
        n_extra_chunks = F.greatest(
            F.ceil(F.size("tokens") / chunk_size).cast("int") - _SEED_TOKENS, F.lit(0)
        )
        for n_chosen in range(_SEED_TOKENS):
            if n_chosen == 1:
                baskets = repartition_work_items(baskets, "tokens", "chunk")
            baskets = baskets.withColumn(
                "chunk",
                F.explode(F.sequence(F.col("chunk") + 1, n_extra_chunks + n_chosen)),
            )
            chunk = F.slice("tokens", F.col("chunk") * chunk_size + 1, chunk_size)
            baskets = baskets.withColumn("items", F.concat("items", chunk))
        copies = F.sequence(F.lit(1), F.least("count", F.lit(min_support_count)))
        return baskets.select("items", F.explode(copies)).select("items")


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each row by the longest matching listed rule, or else block it if a mined rule matches.

    Ties between listed rules go to the first. A null URL, or one without ``://``, matches nothing and is allowed.

    Returns:
        ``page_id``, ``host``, ``path``, the listed ``rule`` as host and path, ``verdict``, and the
        highest-confidence matching ``mined_rule`` with its ``confidence``.
    """
    urls = pages.select("page_id", text_or_empty("url").alias("url"))
    matched = _match_rules(
        urls.select("url").withColumn("url_tokens", url_tokens()), mined_rules
    )
    best = matched.groupBy("url").agg(
        F.max(F.struct("rule.confidence", "rule.support", "rule.tokens")).alias("mined")
    )
    parsed = lookup_join(
        urls, materialize(best), ["url"], spread_by="page_id"
    ).withColumns({"host": extract_host(), "path": extract_path()})
    return parsed.withColumn(
        "listed", _longest_matching_rule(listed_rules, F.col("host"), F.col("path"))
    ).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce(
            "listed.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def url_tokens() -> Column:
    """Return the distinct tokens of ``url``: its host, its TLD, and the words in its host, path and query."""
    return F.array_distinct(F.concat(_site_tokens(), _word_tokens()))


def _site_tokens() -> Column:
    host = extract_host()
    tokens = F.array(
        F.concat(F.lit("site:"), host),
        F.concat(F.lit("tld:"), F.substring_index(host, ".", -1)),
    )
    return F.when(host != "", tokens).otherwise(F.array())


def _word_tokens() -> Column:
    def tokenize(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    name = F.regexp_replace(extract_host(), r"\.[^.]*$", "")
    return F.array_distinct(
        F.concat(
            tokenize("host", name),
            tokenize("path", extract_path()),
            tokenize("query", extract_query()),
        )
    )


def _count_tokens(examples: DataFrame) -> DataFrame:
    exploded = examples.select("blocked", F.explode("url_tokens").alias("token"))
    return exploded.groupBy("token").agg(
        F.count("*").alias("count"), F.count_if("blocked").alias("support")
    )


def _prune_itemsets(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``subsets`` and each match more allowed URLs than the itemset.

    A token that excludes no allowed URL can be removed from any longer rule without lowering its confidence.
    """
    filtered = _with_subset_counts(itemsets, subsets).filter(
        F.col("part_allowed") > F.col("n_allowed")
    )
    return materialize(
        filtered.groupBy("tokens", "n_allowed")
        .count()
        .filter(F.col("count") == F.size("tokens"))
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Return the Apriori candidates: itemsets one token longer whose immediate subsets are all in ``itemsets``."""
    split = itemsets.select(
        F.slice("tokens", 1, F.size("tokens") - 1), F.element_at("tokens", -1)
    )
    pairs = (
        split.toDF("head", "first")
        .join(split.toDF("head", "second"), "head")
        .filter("first < second")
    )
    candidates = pairs.select(
        F.concat("head", F.array("first", "second")).alias("tokens")
    )
    subset_counts = (
        _with_subset_counts(candidates, itemsets)
        .dropna(subset="part_allowed")
        .groupBy("tokens")
        .count()
    )
    return subset_counts.filter(F.col("count") == F.size("tokens")).select("tokens")


def _with_subset_counts(itemsets: DataFrame, subsets: DataFrame) -> DataFrame:
    """Emit one row per leave-one-out subset, with its ``n_allowed`` from ``subsets`` as ``part_allowed``."""
    counts = subsets.select(
        F.col("tokens").alias("part"), F.col("n_allowed").alias("part_allowed")
    )
    subset = F.array_remove("tokens", F.col("left_out"))
    return lookup_join(
        itemsets.withColumn("left_out", F.explode("tokens")),
        counts,
        {"part": subset},
        spread_by="left_out",
    )


def _assign_anchors(candidates: DataFrame, token_counts: DataFrame) -> DataFrame:
    exploded = lookup_join(
        materialize(candidates).withColumn("token", F.explode("tokens")),
        token_counts,
        ["token"],
        spread_by="tokens",
    )
    return exploded.groupBy("tokens").agg(
        F.min(F.struct("count", "token"))["token"].alias("anchor")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of its ``url_tokens``.

    The inverted index stores each rule under its anchor only. The minimum support bounds the number of rules.
    """
    index = materialize(
        rules.groupBy(F.col("anchor").alias("token")).agg(
            F.collect_list(F.struct("*")).alias("rules")
        )
    )
    probes = lookup_join(
        urls.withColumn("token", F.explode("url_tokens")),
        index,
        ["token"],
        spread_by="url",
    )
    candidates = probes.select(*urls.columns, F.explode("rules").alias("rule"))
    return candidates.filter(F.size(F.array_except("rule.tokens", "url_tokens")) == 0)


def _longest_matching_rule(
    listed_rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    matches = []
    for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path)):
        require_one_of("verdict", rule.verdict, (ALLOW, BLOCK))
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        matches.append(F.when(host_matches & path.startswith(rule.path), outcome))
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
