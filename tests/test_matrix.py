"""Test training matrix labels against hand-computed cases."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.domain import Target
from hangarcast.operators.matrix import build_matrix, build_matrix_all_events
from hangarcast.plans import matrix
from hangarcast.sources import schemas
from hangarcast.sources.stored_table import read_table
from hangarcast.sources.tables import create_local_dataframe
from tests.compare import sorted_rows
from tests.tables import figures, interruption, reading, write_tables

READINGS = [
    reading("XY-AAA", "2024-02-29 23:59:59", 10.0, "first.csv"),
    reading("XY-AAA", "2024-03-01 00:00:00", 20.0, "first.csv"),
    reading("XY-AAA", "2024-03-01 09:00:00", 30.0),
    reading("XY-AAA", "2024-03-01 09:05:00", 70.0),
    reading("XY-AAA", "2024-03-05 12:00:00", 50.0),
    reading("XY-AAA", "2024-03-05 12:05:00", None),
    reading("XY-AAA", "2024-03-08 08:00:00", 60.0),
    reading("XY-AAA", "2024-03-10 08:00:00", 65.0),
    reading("XY-AAA", "2024-03-11 08:00:00", 15.0),
    reading("XY-BBB", "2024-03-06 10:00:00", 45.0),
    reading("XY-CCC", "2024-03-08 10:00:00", 25.0),
    reading("XY-CCC", "2024-03-09 10:00:00", None),
    reading("XY-DDD", "2024-03-08 10:00:00", 99.0),
]
REPORTED_DAYS = {
    "XY-AAA": ["02-29", "03-01", "03-05", "03-08", "03-10", "03-11"],
    "XY-BBB": ["03-06", "03-08"],
    "XY-CCC": ["03-08", "03-09", "03-09"],
}
INTERRUPTIONS = [
    interruption("XY-AAA", "2024-03-08 06:00:00"),
    interruption("XY-AAA", "2024-03-08 18:30:00"),
    interruption("XY-AAA", "2024-03-10 07:00:00"),
    interruption("XY-BBB", "2024-03-08 11:00:00"),
    interruption("XY-CCC", "2024-03-09 09:00:00", "2100"),
    interruption("XY-CCC", None),
]

# Columns: aircraft, day, sensor mean, label, all-events label, settled label.
EXPECTED = [
    ("XY-AAA", date(2024, 2, 29), 10.0, 0, 0, 0),
    ("XY-AAA", date(2024, 3, 1), 40.0, 1, 1, 1),
    ("XY-AAA", date(2024, 3, 5), 50.0, 1, 1, 1),
    ("XY-AAA", date(2024, 3, 8), 60.0, 1, 1, 1),
    ("XY-AAA", date(2024, 3, 10), 65.0, 1, 1, 1),
    ("XY-AAA", date(2024, 3, 11), 15.0, 0, 0, None),
    ("XY-BBB", date(2024, 3, 6), 45.0, 0, 1, None),
    ("XY-CCC", date(2024, 3, 8), 25.0, 0, 0, None),
    ("XY-CCC", date(2024, 3, 9), None, 0, 0, None),
    ("XY-CCC", date(2024, 3, 9), None, 0, 0, None),
]


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        sensor_readings=READINGS,
        aircraft_utilization=[
            figures(a, f"2024-{day}")
            for a, days in REPORTED_DAYS.items()
            for day in days
        ],
        operation_interruption=INTERRUPTIONS,
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (matrix.training_matrix, 3),
        (matrix.training_matrix_all_events, 4),
        (matrix.training_matrix_settled, 5),
    ],
)
def test_labels(spark, fleet, job, column):
    result_df = job(spark, fleet).drop("flightcycles", "flighthours", "delayedminutes")
    assert sorted_rows(result_df) == [(*row[:3], row[column]) for row in EXPECTED]


def test_rerun_with_different_target_overwrites_stored_matrix(spark, fleet, tmp_path):
    matrix.training_matrix(spark, fleet, tmp_path)
    matrix.training_matrix(spark, fleet, tmp_path, Target("2100", horizon_days=0))
    df = read_table(spark, tmp_path)
    assert df.count() == len(EXPECTED)
    assert (
        sorted_rows(df.filter("label = 1").select("aircraftid", "timeid"))
        == [("XY-CCC", date(2024, 3, 9))] * 2
    )


@pytest.mark.parametrize(
    "wrong", [{"horizon_days": -1}, {"horizon_days": 1.5}, {"subsystem": 3453}]
)
def test_invalid_target_raises_value_error(wrong):
    with pytest.raises(ValueError):
        Target(**wrong)


DAYS = st.lists(
    st.integers(0, 12).map(lambda n: date(2024, 2, 24) + timedelta(n)), max_size=20
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(measured=DAYS, reported=DAYS, interrupted=DAYS, horizon=st.integers(0, 9))
def test_labels_match_reference_for_any_days_and_horizon(
    spark, measured, reported, interrupted, horizon
):
    sources = (
        create_local_dataframe(
            spark,
            [reading("XY-AAA", str(day), 1.0) for day in measured],
            schemas.SENSOR_READINGS,
        ),
        create_local_dataframe(
            spark,
            [figures("XY-AAA", str(day)) for day in reported],
            schemas.AIRCRAFT_UTILIZATION,
        ),
        create_local_dataframe(
            spark,
            [interruption("XY-AAA", str(day)) for day in interrupted],
            schemas.OPERATION_INTERRUPTION,
        ),
    )
    matrix_days = sorted(day for day in reported if day in measured)
    for build, events in (
        (build_matrix, set(interrupted) & set(matrix_days)),
        (build_matrix_all_events, interrupted),
    ):
        expected = [
            (day, int(any(0 <= (event - day).days <= horizon for event in events)))
            for day in matrix_days
        ]
        assert (
            sorted_rows(
                build(*sources, Target(horizon_days=horizon)).select("timeid", "label")
            )
            == expected
        )
