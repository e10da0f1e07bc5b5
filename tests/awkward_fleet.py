"""A small synthetic fleet dataset covering edge cases, including intentionally malformed files."""

import random
from datetime import datetime, timedelta

from tests.tables import (
    figures,
    interruption,
    logged_score,
    logistic_model,
    reading,
    run,
    sensor_file,
    tree_model,
)

# The first aircraft is oversampled to create data skew.
AIRCRAFT = ["XY-HOT"] * 4 + ["XY-AAA", "XY-BBB", "xy-aaa", "AA (1)", "ab"]
NAN = float("nan")

MALFORMED_FILES = [
    sensor_file("empty-XY-AAA.csv", ""),
    sensor_file("blank-XY-AAA.csv", "\n\r\n\n"),
    sensor_file("header-only-XY-AAA.csv", "date;value"),
    sensor_file(
        "late-header-XY-AAA.csv",
        "\r\n\nvalue;x;date\r\n61.5;ü;2024-03-10 02:30:00\r\n\r\n;;2024-03-11 00:00:00",
    ),
    sensor_file("twice-XY-AAA.csv", "date;value;value\n2024-03-01 10:00:00;1;2\n"),
    sensor_file("padded-XY-AAA.csv", "date; value\n2024-03-01 10:00:00;1\n"),
    sensor_file("marked-XY-AAA.csv", "﻿date;value\n2024-03-01 10:00:00;1\n"),
    sensor_file("commas-XY-AAA.csv", "date,value\n2024-03-01 10:00:00,1\n"),
    sensor_file(
        "trailing-XY-BBB.csv",
        "date;value;\n2024-03-01 10:00:00;7;\n2024-03-01 10:10:00;7\n",
    ),
    sensor_file(
        "lone-return-XY-BBB.csv",
        "date;value\n2024-03-02 10:00:00;1\r\r\n2024-03-02 10:10:00;2\r",
    ),
    sensor_file(
        "values-XY-BBB.csv",
        "date;value\n"
        + "".join(
            f"2024-03-03 10:00:00;{value}\n"
            for value in (
                "ERR",
                "NaN",
                "61,25",
                "1e3",
                "+1",
                "1.",
                ".5",
                " 1",
                "1d",
                "٣",
                '"1"',
                "-007.50",
                "",
                "1 ",
            )
        ),
    ),
    sensor_file(
        "times-XY-BBB.csv",
        "date;value\ndate;value\n"
        + "".join(
            f"{time};5\n"
            for time in (
                "",
                "2024-02-30 10:00:00",
                "2023-02-29 10:00:00",
                "2024-02-29 23:59:59",
                "2024-03-04 24:00:00",
                "2024-03-04 23:59:60",
                "2024-3-4 1:02:03",
                "2024-03-04T10:00:00",
                "2024-03-04 10:00:00.5",
                "0000-00-00 00:00:00",
                "1500-03-01 00:00:00",
                "9999-12-31 23:59:59",
            )
        )
        + "x" * 70_000,
    ),
    sensor_file("only-junk-XY-JNK.csv", "date;value\n???\n"),
    sensor_file("stranger-ZZ-ZZZ.csv", "date;value\n2024-03-05 10:00:00;1\n"),
    sensor_file("a+b %20 [é] {1} #?-AA (1).csv", "date;value\n2024-03-05 10:00:00;2\n"),
    sensor_file("ab.csv", "date;value\n2024-03-05 10:00:00;3\n"),
    sensor_file(".csv", "date;value\n2024-03-05 10:00:00;4\n"),
    sensor_file("_10:30-XY-AAA.csv", "date;value\n2024-03-05 10:30:00;5\n"),
    sensor_file("upper-XY-AAA.CSV", "date;value\n2024-03-05 10:00:00;6\n"),
    sensor_file("partial-XY-AAA.csv.tmp", "date;value\n2024-03-05 10:00:00;7\n"),
    sensor_file("moved-XY-AAA.csv", "date;value\n2024-01-06 10:00:00;9\n"),
    sensor_file("spoiled-XY-AAA.csv", "date;value\n2024-01-07 10:00:00;ERR\n"),
]

STUMP = [(0, 1, 0, 4.5, 9, 6), (0, 2, None, None, 8, 2), (0, 3, None, None, 1, 4)]
FOREST = [
    (4, 7, None, None, 0, 3),
    (4, 1, 3, 60.123, 7, 5),
    (4, 2, None, None, 5, 0),
    (4, 3, 1, 2.0, 2, 5),
    (4, 6, None, None, 2, 2),
    (9, 1, None, None, 3, 1),
    *STUMP,
]


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_timestamp(days: int = 75) -> str:
        return str(
            datetime(2024, 2, 20)
            + timedelta(microseconds=rng.randrange(days * 86_400 * 10**6))
        )

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_sensor_value() -> float:
        return round(rng.gauss(60, 8), 2)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    readings = [
        reading(
            a,
            maybe_null(random_timestamp()),
            maybe_null(random_sensor_value()),
            f"{rng.randrange(9)}-{a}.csv",
            random_timestamp(95),
        )
        for a in rng.choices(AIRCRAFT, k=900)
    ]
    readings += [
        reading("XY-AAA", "2024-01-05 10:00:00", 8.0, "moved-XY-AAA.csv"),
        reading("XY-AAA", None, 8.0, "ab.csv"),
        reading("XY-AAA", "2024-01-07 10:00:00", 8.0, "spoiled-XY-AAA.csv"),
        reading("XY-NIL", None, None),
        reading("XY-END", "9999-12-31 10:00:00", 1.0),
        *(reading("XY-ZER", f"2024-03-0{day} 10:00:00", 0.0) for day in (1, 2, 3)),
        *(
            reading("XY-DST", f"2024-03-10 {time}", None)
            for time in ("01:59:59.9", "02:30:00", "03:00:00.5")
        ),
        *(
            reading("XY-FST", f"2024-03-10 10:00:00.{tenths}", 1.0)
            for tenths in (1, 1, 7)
        ),
        *(
            reading("XY-MIX", f"2024-03-10 10:00:0{time}", 1.0)
            for time in ("0", "0.2", "0.5", "0.9", "5.1", "5.8")
        ),
    ]
    utilization = [
        figures(
            a,
            random_timestamp()[:10],
            maybe_null(rng.randrange(5)),
            maybe_null(rng.choice([0.0, 1.25, 4.5, 9.75, 26.0])),
            maybe_null(rng.choice([-5, 0, 0, 12, 240])),
            rng.choice(["2024-04-01", "2024-05-01", "2024-05-20"]),
        )
        for a in rng.choices([*AIRCRAFT, "XY-IDL"], k=700)
    ]
    utilization.append(figures("XY-END", "9999-12-31"))
    interruptions = [
        interruption(
            maybe_null(a),
            maybe_null(rng.choice([random_timestamp(), random_timestamp()[:10]])),
            maybe_null(
                rng.choice(["3453"] * 5 + ["2100", "2100", "3453 ", "03453", ""])
            ),
            random_timestamp(95),
        )
        for a in rng.choices(
            [*set(AIRCRAFT) - {"ab"}, "XY-AAA ", "XY‐AAA"]
            and sorted({*AIRCRAFT, "XY-AAA "}),
            k=70,
        )
    ]
    interruptions = [
        {**row, "event_id": index}
        for index, row in enumerate(with_duplicates(interruptions))
    ]
    files = [
        sensor_file(
            f"{index}-{a}.csv",
            "date;value\n"
            + "".join(
                f"{random_timestamp()[:19]};{maybe_null(random_sensor_value()) or ''}\n"
                for _ in range(12)
            ),
        )
        for index, a in enumerate(rng.choices(AIRCRAFT, k=14))
    ]
    scores = [
        logged_score(
            a,
            random_timestamp()[:10],
            maybe_null(
                rng.choice([0.0, 0.1, 0.3, 0.5, 1.0, rng.random(), rng.random() / 2])
            ),
            rng.choice(["random_forest", "decision_tree"]),
            rng.choice(["2024-06-01", "2024-06-02"]),
        )
        for a in rng.choices(AIRCRAFT, k=600)
    ]
    interruptions.append(
        {**interruption("XY-SUR", "2024-03-08 23:59:59"), "event_id": -1}
    )
    scores += [
        logged_score("XY-AAA", "2024-03-01", None, "never_scored"),
        logged_score("XY-IDL", "2024-03-01", 0.9, "always_wrong"),
        logged_score("XY-SUR", "2024-03-01", 0.2, "only_positives"),
        *(
            logged_score(f"XY-{letter}", "2024-03-01", 0.75)
            for letter in "abcABCäÄéZz\U0001f6e9ｚ"
        ),
    ]
    return {
        "sensor_readings": with_duplicates(readings),
        "sensor_files": files + MALFORMED_FILES,
        "aircraft_utilization": with_duplicates(utilization),
        "operation_interruption": interruptions,
        "model_runs": _generate_runs(rng),
        "saved_models": _models(),
        "prediction_log": with_duplicates(scores),
    }


def _generate_runs(rng: random.Random) -> list[dict]:
    edge_case_params = [
        {},
        {"maxDepth": 5.9, "maxBins": 8.0},
        {"maxDepth": 11.0, "maxBins": None, "Zeta": 1.0},
        {"numTrees": 16.25, "maxDepth": 3.0, "maxBins": 63.0},
        {"regParam": 0.25, "elasticNetParam": 0.0, "maxIter": 24.0},
    ]
    trials = [
        run(
            f"t{index:03d}",
            "tuning",
            rng.choice(["b1", "b1", "b2", "b3"]),
            rng.randrange(12),
            rng.choice(
                [
                    "decision_tree",
                    "random_forest",
                    "logistic_regression",
                    "random forest",
                    None,
                ]
            ),
            rng.choice([None, NAN, 0.0, 0.5, 0.5, rng.random()]),
            parent_run_id=rng.choice(["search", "search", "missing", None]),
            params=rng.choice(edge_case_params),
            status=rng.choice(["finished", "finished", "failed", "running"]),
            best_model=rng.random() < 0.05,
        )
        for index in range(120)
    ]
    return trials + [
        run("search", "tuning", "b1", 0, "decision_tree"),
        run("unsaved", "final", "b3", 20, "decision_tree", 0.99),
        run("forest", "final", "b1", 21, "random_forest", 0.8, area_under_roc=NAN),
        run("stump", "final", "b1", 22, "decision_tree", 0.8, best_model=True),
        run(
            "linear",
            "final",
            "b2",
            20,
            "logistic_regression",
            0.8,
            params={"regParam": 0.1},
        ),
        run("leaf", "final", "b2", 21, "decision_tree", NAN, best_model=True),
        run("useless", "final", "b0", 1, "decision_tree"),
        run("winner", "final", "b1", 23, None, 0.8, run_name="final best models"),
    ]


def _models() -> list[dict]:
    zero_gain_tree = [
        (0, 1, 2, 6.0, 7, 21),
        (0, 2, None, None, 2, 6),
        (0, 3, None, None, 5, 15),
    ]
    return [
        tree_model("forest", FOREST, "random_forest", 7, "random_forest"),
        tree_model("stump", STUMP, "decision_tree", 3),
        tree_model("useless", zero_gain_tree, "decision_tree", 3),
        tree_model("leaf", [(0, 1, None, None, 1, 1)], "coin", 1),
        tree_model("orphan", STUMP),
        tree_model("t001", STUMP, "half registered", None),
        logistic_model("winner", [0.0] * 5, None, 9),
        logistic_model("linear", [-6.0, 0.1, -0.2, 0.001, 0.1], "Linear", 2),
    ]
