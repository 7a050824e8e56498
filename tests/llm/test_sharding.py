from collections import Counter

import pytest

from foldwise.llm.sharding import (
    assign_shards,
    plan_resharding,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows


def test_key_distribution_is_proportional_to_shard_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(shard_for_key("id", {3: 1, 5: 2, 9: 5}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({3: 5000, 5: 10_000, 9: 25_000}, rel=0.05)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_minimizes_data_movement(spark, after, side, shard, share):
    move_counts = dict(
        plan_resharding(spark.range(20_000), "id", 4, after)
        .groupBy(side)
        .count()
        .collect()
    )
    assert move_counts == {shard: pytest.approx(20_000 * share, rel=0.05)}


def test_shard_assignment_is_independent_of_key_type(spark):
    keys_df = spark.range(100).selectExpr("id", "int(id) AS narrow")
    assert keys_df.filter(
        shard_for_key("id", 8) != shard_for_key("narrow", 8)
    ).isEmpty()


@pytest.mark.usefixtures("tight_limits")
def test_slots_are_contiguous_with_hot_key(spark):
    rows = [
        *((doc_id, "text") for doc_id in range(60)),
        *[(7, "hot")] * 40,
        *EDGE_CASE_ROWS,
    ]
    sharded = assign_shards(
        documents(spark, rows, ["shard", "position", "lot"]), "doc_id", 3
    ).collect()
    sizes = Counter(row.shard for row in sharded)
    assert sort_rows(row[:4] for row in sharded) == sort_rows(
        (*row, "position", "lot") for row in rows
    )
    assert sorted((row.shard, row.slot) for row in sharded) == [
        (s, slot) for s in range(3) for slot in range(sizes[s])
    ]
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(dict(rows))


def test_writes_rows_to_assigned_shards(spark, out):
    written_df = write_shards(spark.range(50), "id", 3, out)
    assert (
        written_df.count() == 50
        and written_df.filter(written_df.shard != shard_for_key("id", 3)).isEmpty()
    )


@pytest.mark.parametrize("shards", [0, {0: 1, 1: 0}, {0: float("nan")}])
def test_weights_must_be_positive(spark, shards):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("id", shards)
