"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from foldwise.llm.components import MAX_EDGES_PER_TASK
from foldwise.llm.documents import BLOCK_BYTES
from foldwise.llm.metric_join import MAX_LEAF_PAIRS, MAX_REGION_SETS
from foldwise.sources.tables import create_small_dataframe

# Low limits that spread a few dozen texts across many blocks, regions and tasks.
SMALL_PARTITION_CONF = {
    BLOCK_BYTES.key: 3000,
    MAX_REGION_SETS.key: 24,
    MAX_LEAF_PAIRS.key: 6,
    MAX_EDGES_PER_TASK.key: 200,
}

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "Word"),
    (904, "ÉCOLE\u00a0école İstanbul 世界 🙂 a\x00b"),
    (905, "x" * 5000),
    (906, "one row that comes twice over"),
    (906, "one row that comes twice over"),
    (906, "and another text under that very id"),
    (None, "a text without any id"),
]


def prose(seed, n_words, n_kinds=3000):
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(n_kinds)) for _ in range(n_words))


def make_word(word_id):
    return "w" + "".join(ascii_lowercase[int(digit)] for digit in str(word_id))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def documents(spark, rows, extra_columns=()):
    """Create a documents DataFrame, adding ``extra_columns`` as string columns to test name collisions."""
    extra_ddl = "".join(f", `{name}` string" for name in extra_columns)
    return create_small_dataframe(
        spark,
        [(*row, *extra_columns) for row in rows],
        f"doc_id bigint, text string{extra_ddl}",
    )


def pages(spark, rows, extra_columns=()):
    extra_ddl = "".join(f", `{name}` string" for name in extra_columns)
    return create_small_dataframe(
        spark,
        [(*row, *extra_columns) for row in rows],
        f"page_id bigint, url string, html string{extra_ddl}",
    )


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def plain_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lowercase_ascii(text))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
