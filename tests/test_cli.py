import json

import pytest

from foldwise import cli


@pytest.mark.parametrize(
    "assignment", ["anealing.seed=1", "annealing.cooling=sudden", "learner=logistic"]
)
def test_invalid_config_override_fails_fast(assignment, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["anneal_feature_subset", "--data-dir", "nowhere", "--set", assignment]
        )
    assert "error:" in capsys.readouterr().err
