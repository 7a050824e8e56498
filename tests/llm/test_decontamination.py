import random

import pytest

from foldwise.llm.decontamination import drop_contaminated, find_contamination
from foldwise.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, plain_words, prose
from tests.support import LOW_THRESHOLD_CONF, session_conf

QUESTION = prose("question", 40)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = plain_words(text), set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "limits", [{}, LOW_THRESHOLD_CONF], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, limits):
    rng = random.Random(0)
    question_words = QUESTION.split()
    short_items = [prose(f"short {size}", size) for size in range(1, 15)]
    items = [
        *enumerate(
            [
                *short_items,
                *(prose(f"binary {seed}", 30, n_kinds=2) for seed in range(5)),
            ]
        ),
        *(
            (100, QUESTION),
            (100, QUESTION),
            (20, QUESTION),
            (21, "la " * 20),
            (22, None),
            (23, "?!"),
            (None, "any id"),
        ),
    ]
    texts = [
        *(
            f"{prose(size, size % 3)} {' '.join(question_words[start : start + size])}"
            for start in range(9)
            for size in (12, 13, 14, 25)
        ),
        *(
            f"{prose(item, rng.randrange(3))} {item} {prose(item, 4)} {item.rpartition(' ')[0]}"
            for item in short_items
        ),
        *(prose(seed, 300, n_kinds=2) for seed in range(10)),
        *(
            f"{' '.join(question_words[:13])} {prose('filler', n_words)}"
            for n_words in (247, 248, 40_000)
        ),
        *(
            QUESTION.upper().replace(" ", ",\n"),
            "la " * 500,
            " ".join(question_words[:7]),
            " ".join(question_words[7:14]),
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (906, QUESTION), (906, QUESTION)]
    with session_conf(spark, limits):
        actual = find_contamination(
            documents(spark, rows, ["n_words", "spans"]), benchmark(spark, items)
        )
        actual = actual.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items))


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (906, QUESTION), (None, QUESTION)], ["contaminated"]
    )
    clean_rows = drop_contaminated(docs, benchmark(spark, [(1, QUESTION)])).collect()
    assert sort_rows(clean_rows) == sort_rows(
        (*row, "contaminated") for row in EDGE_CASE_ROWS
    )
    assert (
        drop_contaminated(docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS) + 2
    )


def test_common_prefix_is_a_hit_only_when_full_ngram_matches(spark):
    prefix = prose("stock phrase", 12)
    items = [(i, f"{prefix} item{i}") for i in range(20_000)]
    rows = [
        (i, f"{prefix} {'other' if i % 1000 else 'item'}{i}") for i in range(20_000)
    ]
    actual = find_contamination(documents(spark, rows), benchmark(spark, items)).filter(
        "n_hit > 0"
    )
    expected = [(i, 13, [str(i)]) for i in range(0, 20_000, 1000)]
    assert sort_rows(
        actual.select("doc_id", "n_hit", "item_ids").collect()
    ) == sort_rows(expected)


def test_merges_adjacent_and_nested_spans_in_document_with_many_hits(spark):
    items = [(1, "a b c"), (2, "b"), (3, "d")]
    actual = find_contamination(
        documents(spark, [(1, "a b c d gap " * 50_000)]), benchmark(spark, items)
    ).first()
    assert list(map(tuple, actual.spans)) == [
        (start, start + 4) for start in range(0, 250_000, 5)
    ]
    assert (actual.n_hit, actual.item_ids) == (200_000, ["1", "2", "3"])
