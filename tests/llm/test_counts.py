import random
from collections import Counter
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import counts
from foldwise.llm.class_model import ClassModel
from foldwise.llm.counts import (
    MAX_DIRECT_BLOCKS,
    Buckets,
    count_across_blocks,
    map_blocks_with_counts,
)
from foldwise.llm.documents import BLOCK_BYTES, DocumentBlocks
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import session_conf

DIRECT_CONF = {BLOCK_BYTES.key: 500}
RELAYED_CONF = DIRECT_CONF | {MAX_DIRECT_BLOCKS.key: 1}


@pytest.fixture(scope="module")
def numbers():
    """Return documents of space-separated integers. Every non-null text contains the hot key 7."""
    rng = random.Random(0)
    texts = [
        " ".join(map(str, [7, *rng.choices(range(2000), k=rng.randrange(30))]))
        for _ in range(200)
    ]
    return [*enumerate(texts), (0, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def keys_of():
    return lambda block: np.array(" ".join(block["text"].to_pylist()).split(), np.int64)


@pytest.mark.parametrize(
    "limits", [DIRECT_CONF, RELAYED_CONF], ids=["direct", "relayed"]
)
def test_each_block_receives_global_counts_for_its_keys(
    spark, numbers, keys_of, limits
):
    def build_count_table(block, key_counts):
        return pa.table({"key": np.unique(keys_of(block)), "n": key_counts})

    with session_conf(spark, limits):
        blocks = DocumentBlocks.deal(documents(spark, numbers))
        global_counts = count_across_blocks(blocks, keys_of, Buckets(100))
        actual = map_blocks_with_counts(
            blocks, global_counts, build_count_table, "key bigint, n bigint"
        ).collect()
    expected = Counter(int(key) for _, text in numbers for key in (text or "").split())
    assert set(map(tuple, actual)) == set(expected.items())


def test_relays_limit_fan_in_for_hot_key_bucket(spark, numbers, keys_of):
    request_counts = []

    def record_request_counts(by_bucket):
        request_counts.extend(row["count"] for row in by_bucket.count().collect())
        return spark.createDataFrame([], "block bigint, bucket bigint, counts binary")

    with session_conf(spark, RELAYED_CONF):
        blocks = DocumentBlocks.deal(documents(spark, numbers))
        counts._route_requests(blocks, keys_of, Buckets(100), record_request_counts)
    assert max(request_counts) == ceil(sqrt(blocks.count)) < blocks.count / 4


def test_relayed_scores_match_direct_scores(spark):
    docs = documents(
        spark, [*((seed, prose(seed, 60)) for seed in range(40)), *EDGE_CASE_ROWS]
    )
    with session_conf(spark, DIRECT_CONF):
        model = ClassModel.fit(docs.filter("doc_id < 8"), n_rounds=0)
        direct_scores = model.score(docs).collect()
    with session_conf(spark, RELAYED_CONF):
        assert sort_rows(model.score(docs).collect()) == sort_rows(direct_scores)


@pytest.mark.parametrize(
    "keys", [[], [0], [3, 4, 300, 1 << 40, (1 << 61) + 1, (1 << 63) - 1]]
)
def test_compressed_buckets_round_trip_keys_and_counts(keys):
    buckets = counts.CompressedBuckets(1 << 60)
    key_counts = keys[::-1]
    unpacked = buckets.unpack(
        buckets.pack(np.array(keys, np.int64), np.array(key_counts, np.int64))
    )
    assert [values.tolist() for values in unpacked] == [keys, key_counts]
