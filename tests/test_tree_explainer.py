from unittest.mock import Mock

import numpy as np

from foldwise.learning.tree_attribution import TreeExplainer


def test_lookup_table_is_cached_across_batches_and_matches_per_row_attributions(
    monkeypatch,
):
    low_mask = np.arange(9) < 4
    odd_mask = np.arange(9) % 2 == 1
    leaves = [
        (1.0, {0: (low_mask, 0.4)}),
        (2.0, {0: (~low_mask, 0.6), 2: (odd_mask, 0.3)}),
        (-3.0, {0: (~low_mask, 0.6), 2: (~odd_mask, 0.7)}),
    ]
    batches = np.random.default_rng(0).integers(9, size=(5, 100, 3))
    mock_get_leaves = Mock(return_value=leaves)
    table_explainer = TreeExplainer(mock_get_leaves)
    table_attributions = [table_explainer.explain(0, batch) for batch in batches]
    assert mock_get_leaves.call_count == 1

    monkeypatch.setattr("foldwise.learning.tree_attribution.TABLE_BYTES", 0)
    row_explainer = TreeExplainer(mock_get_leaves)
    np.testing.assert_allclose(
        table_attributions,
        [row_explainer.explain(0, batch) for batch in batches],
        atol=1e-14,
    )
    assert mock_get_leaves.call_count > len(batches)
