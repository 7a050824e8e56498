import math

import numpy as np
import pytest
from foldwise.plans.tuning import draw_trial_parameters
from tests.support import by_key, write_tables

# Each parameter's type, bounds, log scale and choices.
VALID_PARAMS = {
    "whole": ("int", -1.0, 1.0, None, None),
    "plain": ("float", -1e308, 1e308, False, ["unused"]),
    "logarithmic": ("float", 0.001, 10.0, True, None),
    "whole_logarithmic": ("int", 1.0, 100.0, True, None),
    "fixed": ("float", 0.3, 0.3, True, None),
    "choice": ("categorical", 2.0, 1.0, None, ["a", None, "b"]),
}
INVALID_PARAMS = {
    "no_choices": ("categorical", None, None, None, [None]),
    "unknown_type": ("Int", 1.0, 2.0, None, None),
    "missing_bound": ("int", 1.0, None, None, None),
    "reversed_bounds": ("float", 2.0, 1.0, None, None),
    "fractional_bound": ("int", 1.0, 2.5, None, None),
    "log_scale_not_positive": ("float", 0.0, 1.0, True, None),
}
FIELDS = (
    "param_id",
    "model_name",
    "param_name",
    "param_type",
    "low_bound",
    "high_bound",
    "log_scale",
    "choices",
)


def test_samples_valid_parameters_uniformly_and_reports_invalid_ones(
    spark, tmp_path, out
):
    rows = [
        dict(zip(FIELDS, (i, "model", name, *spec)))
        for i, (name, spec) in enumerate((VALID_PARAMS | INVALID_PARAMS).items())
    ]
    samples = (
        draw_trial_parameters(
            spark, write_tables(tmp_path, {"search_spaces": rows}), out
        )
        .toArrow()
        .to_pandas()
    )
    assert samples.groupby("param_name").size().to_dict() == dict.fromkeys(
        VALID_PARAMS, 500
    )
    assert (samples.number_value.isna() != samples.choice.isna()).all()

    values = samples.pivot(index="trial", columns="param_name", values="number_value")
    normalized = values.plain / 1e308 / 2 + 0.5, np.log(
        values.logarithmic / 0.001
    ) / math.log(10_000)
    for series in normalized:
        assert np.sort(series) == pytest.approx(np.linspace(0, 1, 500), abs=0.1)
    assert abs(np.corrcoef(*normalized)[0, 1]) < 0.15
    assert values.whole.value_counts().to_dict() == pytest.approx(
        {-1: 167, 0: 167, 1: 167}, abs=40
    )
    assert samples.choice.value_counts().to_dict() == pytest.approx(
        {"a": 250, "b": 250}, abs=40
    )
    assert (
        set(values.whole_logarithmic) <= set(range(1, 101))
        and 7 < values.whole_logarithmic.median() < 14
    )
    assert set(values.fixed) == {0.3}
    reported = by_key(
        spark.read.parquet(f"{out}/reports/invalid_parameters"), "param_name"
    )
    assert {name: row["problem"] for name, row in reported.items()} == {
        name: name for name in INVALID_PARAMS
    }
