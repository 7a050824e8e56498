"""Small input tables covering edge cases. All data, including the malformed CSV lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from foldwise.passengers.columns import EXPENSE_COLUMNS, FEATURES

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "Ring",
    "ring",
    " Ring",
    "",
    "Café",
    "Café",
    'a,"b"',
    "a\\",
    "two\r\nlines",
    "a.`b`",
    "～",
    "\U0001f680",
]
COLUMNS = ["row_id", "id_group", "id_num", *FEATURES, "transported"]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        " 7",
        "+7",
        "7.",
        ".5",
        "1e3",
        "-0",
        "007",
        "7\n",
        "٧",
        "NaN",
        "9" * 400,
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    *(
        "tRuE",
        "yes",
        "1",
        '"a,""b"""',
        '"open',
        'st"ray',
        '"a"b',
        '"two\nlines"',
        "extra,field",
    ),
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    train = _make_passengers(rng, 240, labelled=True)
    test = _make_passengers(rng, 90, labelled=False)
    predictions = _make_predictions(rng, train)
    return {
        "passengers_train": train,
        "passengers_test": test,
        "sample_submission": [
            {"row_id": row_id, "passenger_id": f"P{row_id % 50}", "transported": False}
            for row_id in [-999, *(row["row_id"] for row in test[3:])]
        ],
        "manifest_lines": _add_duplicates(rng, _make_manifest_lines(rng)),
        "cv_runs": [
            {
                "run_id": run_id,
                "experiment": "trial runs",
                "model_name": ["forest", "Forest", "boost"][run_id % 3],
                "encoding_name": [None, "NE", "unknown", "NE"][run_id % 4],
                "started_at": _random_timestamp(rng),
            }
            for run_id in range(2, 12)
        ],
        "fold_predictions": _add_duplicates(rng, predictions),
        "feature_attributions": _add_duplicates(
            rng, _make_attributions(rng, predictions)
        ),
        "fold_votes": _add_duplicates(rng, _make_votes(rng)),
        "saved_trees": _make_trees(rng),
        "tuning_trials": _add_duplicates(rng, _make_trials(rng)),
    }


def _maybe_null(rng, value, null_rate=0.15):
    return None if rng.random() < null_rate else value


def _random_timestamp(rng):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(microseconds=rng.randrange(6))


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.sample(rows, len(rows) // 5) + [rows[1]] * 40
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_passengers(rng, n_rows, labelled):
    unseen_categories = [] if labelled else ["Titan"]
    # Consecutive keys this large collide when cast to double.
    keys = rng.sample(range(-50, 400), n_rows // 2) + [
        2**62 + offset for offset in range(n_rows - n_rows // 2)
    ]
    rng.shuffle(keys)
    rows = []
    for row_id in keys:
        values = {
            "id_group": 1 if rng.random() < 0.35 else rng.randrange(2, 70),
            "id_num": rng.randrange(1, 9),
            "home_planet": rng.choice(
                ["Earth", "Europa", "Mars", "earth", *TEXTS[-2:], *unseen_categories]
            ),
            "cryo_sleep": rng.random() < 0.4,
            "cabin_deck": rng.choice([*"ABGTFg", *unseen_categories]),
            "cabin_side": rng.choice("LR"),
            "destination": rng.choice(
                [
                    *TEXTS,
                    *unseen_categories,
                    "Ring",
                    "Ring",
                    f"rare {row_id}",
                    "far " * 500,
                ]
            ),
            "age": rng.choice(
                [
                    -1.0,
                    0.0,
                    12.0,
                    12.5,
                    18.0,
                    18.5,
                    39.9,
                    40.0,
                    60.0,
                    rng.uniform(0, 90),
                ]
            ),
            "vip": rng.random() < 0.3,
        } | {
            name: rng.choice([0.0, -0.0, -40.0, 1250.0, rng.uniform(-900, 2000)])
            for name in EXPENSE_COLUMNS
        }
        row = {name: _maybe_null(rng, value) for name, value in values.items()}
        row |= {"row_id": row_id, "group_size": rng.randrange(1, 9)}
        if labelled:
            transported = rng.random() < (0.85 if values["cryo_sleep"] else 0.2)
            row |= {
                "transported": transported,
                "shopping_mall": values["shopping_mall"],
                "vip": values["vip"],
            }
        rows.append(row)
    return rows


def _make_manifest_lines(rng):
    valid_row = dict(
        zip(
            COLUMNS,
            "5,6,1,Earth,False,G,L,Ring,30.5,True,0.0,1.0,2,-3.25,4.0,2,True".split(
                ","
            ),
            strict=True,
        )
    )
    header_variants = [
        lambda names: names,
        lambda names: rng.sample(names, len(names)),
        lambda names: ["", *names, "note", "note"],
        lambda names: [f'"{name}"' for name in names],
        lambda names: [*names, "transported"],
        lambda names: [*names, "age"],
        lambda names: [name.replace("spa", "Spa") for name in names],
        lambda names: ['"open', *names],
        lambda names: [""],
    ]
    lines = []
    for delivery_id in range(24):
        for file_name in rng.choice(
            [["train.csv", "test.csv"]] * 8 + [["train.csv"], ["Train.csv"]]
        ):
            variant = header_variants[delivery_id % 9 if rng.random() < 0.6 else 0]
            names = variant(COLUMNS[:-1] if file_name == "test.csv" else COLUMNS)
            texts = {1: ",".join(names)} if rng.random() < 0.9 else {}
            for line_no in rng.sample(
                [0, *range(2, 4000)], 200 if delivery_id == 0 else rng.randrange(8)
            ):
                fields = [valid_row.get(name.strip('"'), "") for name in names]
                if rng.random() < (0.8 if delivery_id < 12 else 0.05):
                    fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
                texts[line_no] = rng.choice(
                    [",".join(fields)] * 12 + [None, "", ",".join(fields[:-1])]
                )
            file_metadata = {
                "delivery_id": delivery_id,
                "file_name": file_name,
                "sent_at": _random_timestamp(rng),
            }
            lines += [
                file_metadata | {"line_no": line_no, "line_text": text}
                for line_no, text in texts.items()
            ]
    return lines


def _random_probability(rng):
    return _maybe_null(
        rng, rng.choice([0.0, 0.25, 0.5, 0.75, 1.0, rng.random(), rng.random()]), 0.1
    )


def _make_predictions(rng, train):
    run_sizes = {1: 200, 2: 60, 3: 60, 4: 4, 5: 30, 6: 3, 7: 1, 8: 1, 10: 1}
    return [
        {
            "run_id": run_id,
            "row_id": row_id,
            "fold": rng.randrange(2 + run_id),
            "transported": rng.random() < 0.5,
            "probability": {5: 0.5, 6: None}.get(run_id, _random_probability(rng)),
            "scored_at": _random_timestamp(rng),
        }
        for run_id, size in run_sizes.items()
        for row_id in rng.sample([-999, *(row["row_id"] for row in train)], size)
    ]


def _make_attributions(rng, predictions):
    return [
        {
            "run_id": row["run_id"],
            "row_id": row["row_id"],
            "feature": feature,
            "attribution": _maybe_null(
                rng, 0.0 if feature in TEXTS else rng.uniform(-1.5, 1.5)
            ),
        }
        for row in [*rng.sample(predictions, 150), {"run_id": 99, "row_id": 1}]
        for feature in ["age", "Age", "spa", *TEXTS[-2:]]
    ]


def _make_votes(rng):
    def make_vote(run_id, row_id, fold, probability):
        return {
            "run_id": run_id,
            "row_id": row_id,
            "fold": fold,
            "probability": probability,
            "scored_at": _random_timestamp(rng),
        }

    tied_votes = [make_vote(9, 1, fold, [0.1, 0.9][fold % 2]) for fold in range(10)]
    random_votes = [
        make_vote(*map(rng.randrange, (2, 12, 10)), _random_probability(rng))
        for _ in range(500)
    ]
    return [*tied_votes, make_vote(9, 2, 0, None), *random_votes]


def _make_trees(rng):
    candidate_splits = [
        ("age", 18.0),
        ("age", 40.0),
        ("spa", 0.0),
        ("spa", -100.0),
        ("cryo_sleep", 0.5),
        ("group_size", 4.0),
    ]

    def make_tree(fold, depth):
        return {
            "fold": fold,
            "splits": [
                dict(zip(["feature", "threshold"], rng.choice(candidate_splits)))
                for _ in range(depth)
            ],
            "leaf_values": [rng.uniform(-1, 1) for _ in range(1 << depth)],
            "leaf_rows": [rng.choice([0, 0, 3, 50]) for _ in range(1 << depth)],
        }

    invalid_overrides = [
        {"splits": [{"feature": "destination", "threshold": 0.0}]},
        {"splits": [{"feature": "id_num", "threshold": 0.0}]},
        {"splits": [{"feature": "vr_deck", "threshold": None}]},
        {"splits": [None]},
        {"leaf_values": [0.5, None]},
        {"leaf_rows": [None, 1]},
        {"leaf_values": [0.5]},
        {"leaf_rows": [1, 2, 3]},
    ]
    trees = [make_tree(3 * (tree_id % 10), rng.randrange(5)) for tree_id in range(30)]
    trees += [make_tree(77, 1) | override for override in invalid_overrides]
    return [row | {"tree_id": tree_id} for tree_id, row in enumerate(trees)]


def _make_trials(rng):
    def random_score():
        return _maybe_null(
            rng, rng.choice([0.0, 0.7, 0.7, round(rng.random(), 2)]), 0.08
        )

    def random_param(name):
        value = rng.choice(
            ["3", "3.0", "1e-05", "leaf", "NaN", " 3", *map(str, range(-4, 12))]
        )
        return {
            "param_name": _maybe_null(rng, name),
            "param_value": _maybe_null(rng, value),
        }

    trials = []
    for trial_id in rng.sample(range(1000), 260):
        study_id = rng.choice([1, 1, 1, 2, 3, 4])
        trials.append(
            {
                "trial_id": trial_id,
                "study_id": study_id,
                "model_name": rng.choice(["boost", "Boost"]),
                "encoding_name": rng.choice(["NE", "Mixed"]),
                "metric": rng.choice(["accuracy", "mae", "mae", "MAE"]),
                "params": _maybe_null(
                    rng, [_maybe_null(rng, random_param(name)) for name in "baa"]
                ),
                "rung_scores": _maybe_null(
                    rng, [random_score() for _ in range(rng.choice([0, 2, 5, 5, 5, 6]))]
                ),
                "score": None if study_id == 4 else random_score(),
                "finished_at": _random_timestamp(rng),
            }
        )
    return trials
