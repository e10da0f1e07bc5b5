"""Tests for report jobs on a small synthetic fleet, with all expected rows computed by hand."""

from datetime import date, datetime, timedelta
from math import log, nan, sqrt

import pytest

from hangarcast.ml.explanation import explain, compute_feature_medians
from hangarcast.ml.saved_model import SavedModel
from hangarcast.plans import (
    exploration,
    ingest,
    labels,
    matrix,
    monitoring,
    records,
    scoring,
)
from hangarcast.sources.tables import FleetTables
from tests.compare import sorted_rows
from tests.tables import (
    figures,
    interruption,
    logged_score,
    reading,
    run,
    sensor_file,
    tree_model,
    write_tables,
)

A, B, Z = "XY-AAA", "XY-BBB", "XY-ZZZ"
TREE = "decision_tree"


def march(day: int) -> date:
    """Return the given day of March 2024. Day 0 is February 29, and day 4 is a Monday."""
    return date(2024, 2, 29) + timedelta(day)


def march_at_10am(day: int) -> datetime:
    return datetime.fromisoformat(f"{march(day)} 10:00")


def population_stability_index(
    baseline_counts: list[int], current_counts: list[int]
) -> float:
    proportions = [
        ((a + 1) / (sum(baseline_counts) + 8), (b + 1) / (sum(current_counts) + 8))
        for a, b in zip(baseline_counts, current_counts)
    ]
    return sum((b - a) * log(b / a) for a, b in proportions)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    sensor_values = [
        (A, 1, 10),
        (A, 2, 40),
        (A, 9, 60),
        (A, 10, None),
        (B, -1, 50),
        (B, 5, 80),
        (Z, 5, 0),
        (Z, 6, 7),
    ]
    utilization = [
        (A, 1, 1, 2),
        (A, 2, 2, 4),
        (A, 9, 4, 8),
        (A, 10, None, 30),
        (B, 5, 5, 10),
        (B, 6, 0, 0),
    ]
    events = [
        (A, "09 00:00"),
        (A, "09 00:00"),
        (A, "09 23:00"),
        (A, "12 12:00"),
        (B, "06 12:00"),
        (None, "09 12:00"),
    ]
    trials = [
        ("b1", 0.5, 3),
        ("b1", 0.7, 4.9),
        ("b1", 0.7, 5),
        ("b1", nan, 10),
        ("b2", 0.9, 11),
        ("b2", None, 3),
    ]
    scores = [
        (A, 1, 0.9),
        (A, 2, 0.9),
        (A, 4, 0.5),
        (B, 4, 0.2),
        (Z, 4, 1.0),
        (A, 5, None),
    ]
    # If sensor_avg <= 50, the tree scores 0 for flighthours <= 3 and 1 otherwise. If sensor_avg > 50, it scores 0.25.
    nodes = [(0, 1, 3, 50, 4, 4), (0, 2, 0, 3, 1, 3)]
    nodes += [
        (0, 3, None, None, 3, 1),
        (0, 4, None, None, 1, 0),
        (0, 5, None, None, 0, 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        sensor_readings=[
            reading(aircraft_id, str(march_at_10am(day)), value)
            for aircraft_id, day, value in sensor_values
        ]
        + [reading(A, "2024-03-01 10:10", 25, landed="2024-04-03")] * 2
        + [reading(A, None, 5)],
        sensor_files=[
            sensor_file(
                f"1-{A}.csv",
                "date;value\n2024-03-09 10:00:00;100\n2024-03-09 10:10:00;\nshort\n",
            ),
            sensor_file(f"2-{Z}.csv", "\ndate;value\r\n2024-02-30 10:00:00;-1.5\r\n"),
            sensor_file("3.csv", "note"),
            sensor_file("4.csv.tmp", "date;value\n"),
        ],
        aircraft_utilization=[
            figures(aircraft_id, str(march(day)), *values)
            for aircraft_id, day, *values in utilization
        ]
        + [figures(A, "2024-03-02", 3, 6, loaded="2024-04-02")],
        operation_interruption=[
            interruption(aircraft_id, f"2024-03-{time}") for aircraft_id, time in events
        ]
        + [interruption(B, "2024-03-05 08:00", "3453 ")],
        model_runs=[
            run(
                f"t{seq}",
                "tuning",
                batch_id,
                seq,
                TREE,
                pr_auc,
                parent_run_id="search",
                params={"maxDepth": depth},
            )
            for seq, (batch_id, pr_auc, depth) in enumerate(trials, start=1)
        ]
        + [
            run("f1", "final", "b1", 9, TREE, 0.8),
            run("f2", "final", "b2", 1, TREE, 0.8),
        ]
        + [run("f3", "final", "b0", 1, TREE, nan)],
        saved_models=[
            tree_model("f1", nodes, TREE, 2),
            tree_model("f2", [(0, 1, None, None, 1, 1)], TREE, 1),
        ],
        prediction_log=[
            logged_score(aircraft_id, str(march(day)), score, "f")
            for aircraft_id, day, score in scores
        ]
        + [
            logged_score(A, "2024-03-04", 0.2, "f", scored="2024-04-02"),
            logged_score(Z, "2024-03-04", 0.1, "g"),
        ],
    )


FEATURE_ROWS = [
    (A, march(1), 1, 2, 0, 20),
    (A, march(2), 2, 4, 0, 40),
    (A, march(2), 3, 6, 0, 40),
    (A, march(9), 4, 8, 0, 60),
    (A, march(10), None, 30, 0, None),
    (B, march(5), 5, 10, 0, 80),
]
SENSOR_STATS_AROUND_EVENTS = {
    -11: (1, 20, None),
    -10: (1, 40, None),
    -8: (1, 20, None),
    -7: (2, 45, sqrt(50)),
    -3: (1, 60, None),
    -1: (1, 80, None),
    0: (1, 60, None),
}
MISSING_INPUTS = (0, 0, None, None, None, None, None, "missing")
APRIL_1 = datetime(2024, 4, 1)
APRIL_2 = datetime(2024, 4, 2)

EXPECTED = {
    matrix.unlabelled_features: FEATURE_ROWS,
    labels.same_day_interruptions: [
        (*row, flag)
        for row, flag in zip(FEATURE_ROWS, [None, None, None, 1, None, None])
    ],
    labels.observed_interruptions: [(A, march(9), 4, 8, 0, 60)],
    labels.horizon_days: [
        *((A, march(day), 1, 9 - day) for day in (2, 3, 4)),
        *((A, march(day), 2, 9 - day) for day in (5, 6, 7, 8, 9)),
        *((A, march(day), 1, 12 - day) for day in (10, 11, 12)),
        *((B, march(day), 1, 6 - day) for day in range(-1, 7)),
    ],
    labels.subsystem_labels: [
        ("3453", A, march(2), march(9)),
        ("3453", A, march(9), march(9)),
        ("3453 ", B, march(5), march(5)),
    ],
    labels.horizon_sweep: [
        (0, 6, 1, 1, 1 / 6),
        (1, 6, 1, 2, 1 / 6),
        *((horizon, 6, 1, 3, 1 / 6) for horizon in range(2, 7)),
        (7, 6, 3, 5, 3 / 6),
        *((horizon, 6, 4, 6, 4 / 6) for horizon in range(8, 31)),
    ],
    labels.join_coverage: [
        (A, 4, 0, 0, 0, 1),
        (B, 1, 1, 1, 1, 1 / 3),
        (Z, 0, 0, 2, 2, 0),
    ],
    labels.unobserved_interruptions: [
        (A, march(12), False, False, 1),
        (B, march(6), True, False, 1),
    ],
    ingest.sensor_schema_inference: [
        ("date;value", 1, "date", 2, 0, 0, 0, 2, 1, "string"),
        ("date;value", 2, "value", 2, 1, 1, 1, 0, 0, "double"),
        ("note", 1, "note", 1, 0, 0, 0, 0, 0, "string"),
    ],
    ingest.source_quality_report: [
        ("aircraft_utilization", "null_figure", 7, 1),
        ("aircraft_utilization", "out_of_range", 7, 1),
        ("aircraft_utilization", "repeated", 7, 1),
        ("operation_interruption", "null_key", 7, 1),
        ("operation_interruption", "repeated", 7, 1),
        ("operation_interruption", "unknown_aircraft", 7, 0),
        ("sensor_readings", "null_date", 11, 1),
        ("sensor_readings", "null_value", 11, 1),
        ("sensor_readings", "repeated", 11, 1),
        ("sensor_readings", "unknown_aircraft", 11, 2),
    ],
    exploration.flight_sensor_summary: [
        (
            A,
            f"flight-{A}.csv",
            7,
            1,
            27.5,
            5,
            60,
            march_at_10am(1),
            march_at_10am(10),
            604_800,
        ),
        (
            B,
            f"flight-{B}.csv",
            2,
            0,
            65,
            50,
            80,
            march_at_10am(-1),
            march_at_10am(5),
            518_400,
        ),
        (
            Z,
            f"flight-{Z}.csv",
            2,
            0,
            3.5,
            0,
            7,
            march_at_10am(5),
            march_at_10am(6),
            86_400,
        ),
    ],
    exploration.sensor_baseline_deviation: [
        (A, march(1), 20, 0, None, None),
        (A, march(2), 40, 1, 20, 2),
        (A, march(9), 60, 2, 30, 2),
        (B, march(-1), 50, 0, None, None),
        (B, march(5), 80, 1, 50, 1.6),
        (Z, march(5), 0, 0, None, None),
        (Z, march(6), 7, 1, 0, None),
    ],
    exploration.sensor_lead_profile: [
        (offset, *SENSOR_STATS_AROUND_EVENTS.get(offset, (0, None, None)))
        for offset in range(-21, 8)
    ],
    exploration.days_to_next_interruption: [
        (A, march(1), 8, None),
        (A, march(2), 7, None),
        (A, march(9), 0, None),
        (A, march(10), 2, 1),
        (B, march(5), 1, None),
        (B, march(6), 0, None),
    ],
    exploration.interruption_rates: [
        ("3453", march(1), 4, 2, 56, 4000 / 56),
        ("3453 ", march(1), 1, 1, 56, 1000 / 56),
    ],
    exploration.usage_between_interruptions: [
        (A, march(9), None, 3, 16, 8),
        (A, march(12), march(9), 1, 30, 0),
        (B, march(6), None, 2, 10, 5),
    ],
    exploration.feature_profile_by_label: [
        ("delayedminutes", 0, 3, 0, 0, 0, 0, 0, 0),
        ("delayedminutes", 1, 3, 0, 0, 0, 0, 0, 0),
        ("flightcycles", 0, 3, 1, 3, sqrt(8), 1, 3, 5),
        ("flightcycles", 1, 3, 0, 3, 1, 2, 3, 4),
        ("flighthours", 0, 3, 0, 14, sqrt(208), 2, 10, 30),
        ("flighthours", 1, 3, 0, 6, 2, 4, 6, 8),
        ("sensor_avg", 0, 3, 1, 50, sqrt(1800), 20, 50, 80),
        ("sensor_avg", 1, 3, 0, 140 / 3, sqrt(400 / 3), 40, 40, 60),
    ],
    exploration.feature_correlation: [
        *(
            ("delayedminutes", other, 5, None)
            for other in ("flightcycles", "flighthours", "label", "sensor_avg")
        ),
        ("flightcycles", "flighthours", 5, 1),
        ("flightcycles", "label", 5, 0),
        ("flightcycles", "sensor_avg", 5, 140 / sqrt(20_800)),
        ("flighthours", "label", 5, 0),
        ("flighthours", "sensor_avg", 5, 140 / sqrt(20_800)),
        ("label", "sensor_avg", 5, -4 / sqrt(2496)),
    ],
    exploration.feature_drift: [
        (
            "delayedminutes",
            6,
            1,
            0,
            0,
            population_stability_index(
                [6, 0, 0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0, 0, 0]
            ),
        ),
        (
            "flightcycles",
            5,
            1,
            3,
            4,
            population_stability_index(
                [0, 1, 1, 1, 0, 1, 1, 0], [0, 0, 0, 0, 0, 1, 0, 0]
            ),
        ),
        (
            "flighthours",
            6,
            1,
            10,
            8,
            population_stability_index(
                [0, 0, 2, 3, 0, 0, 0, 1], [0, 0, 0, 1, 0, 0, 0, 0]
            ),
        ),
        (
            "sensor_avg",
            5,
            1,
            48,
            100,
            population_stability_index(
                [0, 1, 0, 2, 0, 1, 1, 0], [0, 0, 0, 0, 0, 0, 0, 1]
            ),
        ),
    ],
    records.hyperparameter_effects: [
        (TREE, "maxDepth", 1, 2, 0.6, 0.7),
        (TREE, "maxDepth", 2, 1, 0.7, 0.7),
    ],
    records.best_trial_params: [
        ("b1", TREE, "t2", 3, -0.7, 4, *[None] * 5),
        ("b2", TREE, "t5", 1, -0.9, 11, *[None] * 5),
    ],
    records.tuning_progress: [
        (TREE, 1, 2, 0.7, 2),
        (TREE, 2, 1, 0.7, 1),
        (TREE, 3, 1, 0.7, 0),
    ],
    records.best_run: [("f1", "b1", TREE, 0.8, *[None] * 6)],
    records.tree_feature_importance: [
        ("f1", "delayedminutes", 0, 0),
        ("f1", "flightcycles", 0, 0),
        ("f1", "flighthours", 1, 0.6),
        ("f1", "sensor_avg", 1, 0.4),
        *(
            ("f2", feature, 0, None)
            for feature in (
                "delayedminutes",
                "flightcycles",
                "flighthours",
                "sensor_avg",
            )
        ),
    ],
    scoring.registered_model_comparison: [(TREE, 2, 5, 3, 11 / 12, 23 / 24)],
    scoring.explain_predictions: [(A, march(9), "f1", 0.25, 0.25, 0, 0, 0, 0)],
    monitoring.threshold_curve: [
        ("f", 1.0, 0, 1, 0, 0, 0.5),
        ("f", 0.9, 1, 2, 1 / 3, 0.25, 1),
        ("f", 0.5, 2, 2, 0.5, 0.5, 1),
        ("f", 0.2, 4, 2, 2 / 3, 1, 1),
        ("g", 0.1, 0, 1, 0, None, 1),
    ],
    monitoring.best_alert_threshold: [("f", 0.2, 6, 4, 0.8, 2 / 7)],
    monitoring.weekly_confusion: [
        ("f", march(-3), 1, 1, 0, 0, 0.5, 1, 0.5),
        ("f", march(4), 0, 1, 3, 0, 0, 0, 0),
        ("g", march(4), 0, 0, 0, 1, None, None, 1),
    ],
    monitoring.score_calibration: [
        ("f", 2, 2, 0.2, 1, 0.64),
        ("f", 5, 1, 0.5, 1, 0.25),
        ("f", 9, 3, 2.8 / 3, 1 / 3, 1.82 / 3),
        ("g", 1, 1, 0.1, 0, 0.01),
    ],
    monitoring.interruption_warning_lead: [
        ("f", A, march(9), 2, 1, 7, "warned"),
        ("f", A, march(12), 0, 0, None, "unscored"),
        ("f", B, march(6), 1, 0, None, "missed"),
        *(
            ("g", aircraft_id, march(day), 0, 0, None, "unscored")
            for aircraft_id, day in ((A, 9), (A, 12), (B, 6))
        ),
    ],
    monitoring.daily_riskiest_aircraft: [
        ("f", march(1), 1, A, 0.9),
        ("f", march(2), 1, A, 0.9),
        ("f", march(4), 1, Z, 1.0),
        ("f", march(4), 2, A, 0.2),
        ("f", march(4), 3, B, 0.2),
        ("g", march(4), 1, Z, 0.1),
    ],
    monitoring.prediction_input_audit: [
        ("f", A, march(1), APRIL_1, 1, 2, 10, 20, 1, 2, 0, "current"),
        ("f", A, march(2), APRIL_1, 1, 0, 40, 40, 2, 4, 0, "restated"),
        ("f", A, march(4), APRIL_1, *MISSING_INPUTS),
        ("f", A, march(4), APRIL_2, *MISSING_INPUTS),
        ("f", A, march(5), APRIL_1, *MISSING_INPUTS),
        ("f", B, march(4), APRIL_1, *MISSING_INPUTS),
        ("f", Z, march(4), APRIL_1, *MISSING_INPUTS),
        ("g", Z, march(4), APRIL_1, *MISSING_INPUTS),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_rows(spark, fleet, job):
    rows = sorted_rows(job(spark, fleet))
    rows = [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    assert rows == EXPECTED[job]


def test_attribution_is_split_between_interacting_features(spark, fleet):
    feature_rows = [
        (2.0, 1, 0, 60.0),
        (4.0, 2, 0, 40.0),
        (8.0, 3, 0, 20.0),
        (9.0, 4, 0, 70.0),
    ]
    features_df = spark.createDataFrame(
        feature_rows,
        "flighthours double, flightcycles long, delayedminutes long, sensor_avg double",
    )
    medians = compute_feature_medians(features_df)
    model = SavedModel.first_of(
        FleetTables(spark, fleet).models.filter("run_id = 'f1'")
    )
    assert medians == {
        "flighthours": 4,
        "flightcycles": 2,
        "delayedminutes": 0,
        "sensor_avg": 40,
    }
    assert [row[4:] for row in sorted_rows(explain(features_df, model, medians))] == [
        (0.25, 1, -0.5, 0, 0, -0.25),
        (1, 1, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
        (0.25, 1, 0, 0, 0, -0.75),
    ]


@pytest.mark.parametrize(
    "job", [scoring.explain_predictions, monitoring.prediction_input_audit]
)
def test_empty_input(spark, empty, job):
    assert job(spark, empty).isEmpty()
