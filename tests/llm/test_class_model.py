import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from foldwise.llm.class_model import ClassModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SMALL_PARTITION_CONF,
    documents,
    sort_rows,
    lowercase_ascii,
    split_on_whitespace,
)
from tests.support import LOW_THRESHOLD_CONF, session_conf

PARTS_OF_SPEECH = [
    [f"{pos_tag}{i}" for i in range(6)]
    for pos_tag in ("article", "adjective", "noun", "verb")
]


def make_sentences(seed, n_sentences=8):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * n_sentences)


def tokens(text):
    return [*split_on_whitespace(lowercase_ascii(text)), None]


TRAINING_ROWS = [*((seed, make_sentences(seed)) for seed in range(60)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def model(spark):
    with session_conf(spark, SMALL_PARTITION_CONF):
        return ClassModel.fit(
            documents(spark, TRAINING_ROWS, ["bucket", "keys"]), n_classes=9, n_rounds=6
        )


def test_exchange_clustering_separates_parts_of_speech(model):
    classes = [set(model.classes_of(words).tolist()) for words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set().union(*classes))


def test_rare_words_are_clustered_by_their_own_context(spark):
    # These words share a suffix, and each occurs only 12 times in over a million tokens.
    rare_words = [f"{words[0]}ing" for words in PARTS_OF_SPEECH]
    rows = [(seed, make_sentences(seed, 2500)) for seed in range(100)]
    for position, word in enumerate(rare_words):
        for seed in range(12):
            words = make_sentences(f"{word} {seed}", 3).split()
            words[len(PARTS_OF_SPEECH) + position] = word
            rows.append((len(rows), " ".join(words)))
    model = ClassModel.fit(documents(spark, rows), n_classes=9, n_rounds=6)
    classes = [
        set(model.classes_of([*words, word]).tolist())
        for words, word in zip(PARTS_OF_SPEECH, rare_words)
    ]
    assert sum(map(len, classes)) == len(set().union(*classes))


def test_model_is_unchanged_when_vocabulary_exceeds_broadcast_threshold(spark, model):
    docs = documents(spark, TRAINING_ROWS)
    with session_conf(spark, SMALL_PARTITION_CONF | LOW_THRESHOLD_CONF):
        shuffle_model = ClassModel.fit(docs, n_classes=9, n_rounds=6)
    assert np.array_equal(shuffle_model.pairs, model.pairs) and np.array_equal(
        shuffle_model.group_classes, model.group_classes
    )
    assert sort_rows(shuffle_model.score(docs).collect()) == sort_rows(
        model.score(docs).collect()
    )


def test_counts_and_probabilities_match_training_tokens(model):
    bigram_counts = Counter(
        bigram
        for _, text in TRAINING_ROWS
        for bigram in pairwise([0, *model.classes_of(tokens(text)[:-1]), 0])
    )
    assert {
        bigram: count for bigram, count in np.ndenumerate(model.pairs) if count
    } == bigram_counts
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    transitions, totals = model.smoothed()
    assert transitions.sum(axis=1) == pytest.approx(1) and set(
        totals - model.pairs.sum(axis=0)
    ) <= {0, 1}


@pytest.mark.usefixtures("small_parts")
def test_reloaded_model_scores_match_summed_token_log_probabilities(spark, model, out):
    model.save(spark, out)
    reversed_text = " ".join(reversed(make_sentences("new").split()))
    rows = [
        (1, make_sentences("new")),
        (2, reversed_text),
        (3, "Article1 unseen words"),
        (4, make_sentences("long", 5000)),
        *EDGE_CASE_ROWS,
    ]
    counts, (transitions, totals) = (
        Counter(token for _, text in TRAINING_ROWS for token in tokens(text)),
        model.smoothed(),
    )

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        class_bigrams = pairwise([0, *model.classes_of(tokens(text)[:-1]), 0])
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        score = sum(
            log10(transitions[bigram] * max(count, 1) / totals[bigram[1]])
            for bigram, count in zip(class_bigrams, token_counts)
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
            pytest.approx(score),
        )

    scored = (
        ClassModel.load(spark, out)
        .score(documents(spark, rows, ["score", "block"]))
        .collect()
    )
    scored.sort(key=lambda row: repr(row[:2]))
    assert [row[:5] for row in scored] == sorted(
        (compute_expected_row(*row) for row in rows), key=lambda row: repr(row[:2])
    )
    assert scored[0].perplexity < 8 and scored[1].perplexity > 100


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = ClassModel.fit(documents(spark, []), n_rounds=1)
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
