import os
import random
from collections import Counter
from math import ceil
from pathlib import Path
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import tokenizing
from foldwise.llm.documents import DocumentBlocks
from foldwise.llm.jobs import DEFAULT_TOKENIZER
from foldwise.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from foldwise.sources.workspace import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "🙂",
    "<|endoftext|>",
    ".",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return Tokenizer.from_file(path), tokenizing.TextEncoder(Path(path).read_text())


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=4), memory=st.sampled_from([0, 1 << 20])
)
def test_word_cache_does_not_change_token_ids(tokenizers, texts, memory):
    tokenizer, encoder = tokenizers
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", memory)
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 32), max_size=40))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(sizes):
    cost = AttentionCost(1, 0.25)
    n_sequences = ceil(sum(sizes) / 32)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(sizes)
    for item, start, length, sequence, offset in pack_balanced(sizes, 32, cost):
        assert (remaining[item], start, offset) == (
            max(remaining),
            sizes[item] - remaining[item],
            used[sequence],
        )
        if candidate_costs := [
            costs[i] for i in range(n_sequences) if used[i] + remaining[item] <= 32
        ]:
            assert (length, costs[sequence]) == (remaining[item], min(candidate_costs))
        used[sequence] += length
        costs[sequence] += cost.of(length)
        remaining[item] -= length
    assert not any(remaining) and max(used, default=0) <= 32


def test_balanced_packing_has_lower_cost_variance_than_first_fit():
    rng, cost = random.Random(0), AttentionCost(0, 1)
    sizes = [rng.randrange(1, 400) for _ in range(500)]
    balanced = Counter()
    first_fit = []
    for _, _, length, sequence, _ in pack_balanced(sizes, 1024, cost):
        balanced[sequence] += cost.of(length)
    for size in sorted(sizes, reverse=True):
        if all(sum(sequence) + size > 1024 for sequence in first_fit):
            first_fit.append([])
        next(sequence for sequence in first_fit if sum(sequence) + size <= 1024).append(
            size
        )
    assert (
        pstdev(balanced.values())
        < pstdev(sum(map(cost.of, sequence)) for sequence in first_fit) / 5
    )


@pytest.mark.usefixtures("small_parts")
def test_packs_each_token_exactly_once_with_bounded_padding(spark):
    rows = [
        *((i, prose(i, 3 * i)) for i in range(40)),
        (50, prose("long", 5000)),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(spark, rows, ["block", "start", "ids"])
    packed_df = materialize(pack_documents(input_df, get_tokenizer_path(), capacity=64))
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    tokenized = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized
        for entry in enumerate(ids)
    ) == Counter(
        (chunk.doc_id, chunk.doc_tokens, *entry)
        for chunk in chunks
        for entry in enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
    )
    sequences = {
        sequence.sequence_id: sequence
        for sequence in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[
                4 * chunk.offset : 4 * (chunk.offset + chunk.length)
            ]
            == chunk.ids
        )
    padding = [64 - sequence.n_tokens for sequence in sequences.values()]
    assert min(padding) == 0 and sum(padding) < 64 * len(
        {sequence_id >> 32 for sequence_id in sequences}
    )
    repacked_df = pack_documents(
        input_df.repartition(3), get_tokenizer_path(), capacity=64
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == chunks


@pytest.mark.usefixtures("small_parts")
def test_duplicate_rows_are_distributed_across_blocks(spark):
    sizes = (
        DocumentBlocks.deal(documents(spark, [(1, "the same row again")] * 900))
        .rows.groupBy("block")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in sizes) == 900 and max(size for _, size in sizes) < 120
    )
