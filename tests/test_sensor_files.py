"""Test reading flight files from a table and a directory. The files are synthetic and deliberately malformed."""

import os
from datetime import date, datetime

import pytest
from hangarcast.incremental.sensor_load import SensorLoader
from hangarcast.operators.sensor_columns import (
    infer_columns,
    parse_typed_fields,
    build_wide_readings,
)
from hangarcast.operators.sensor_lines import parse_flight_readings, get_rejected_lines
from hangarcast.plans import ingest
from hangarcast.sources.schemas import SENSOR_FILES
from hangarcast.sources.tables import FleetTables, create_local_dataframe
from hangarcast.sources.workspace import stage_as_parquet
from hangarcast.streaming.sensors import ingest_files
from tests.awkward_fleet import MALFORMED_FILES
from tests.compare import physical_plan, sorted_rows
from tests.tables import sensor_file

LISTED_FILES = [
    file for file in MALFORMED_FILES if not file["file_name"].startswith((".", "_"))
]


def test_each_data_line_is_parsed_or_rejected_with_line_number(spark):
    lines = [
        "",
        "value;channel;date",
        "61.5;ch1;2024-06-03 23:55:00",
        "",
        ";ch1;2024-06-04 00:05:00",
        "value;channel;date",
        "NaN;ch1;2024-06-04 00:15:00",
        "62;ch1",
    ]
    file_name = "archive_240603-F00000012345-QA-BCD.csv"
    files_df = create_local_dataframe(
        spark, [sensor_file(file_name, "\r\n".join(lines))], SENSOR_FILES
    )
    flight_fields = (file_name, "240603-F00000012345-QA-BCD.csv", "QA-BCD")
    assert sorted_rows(parse_flight_readings(files_df)) == [
        (*flight_fields, datetime(2024, 6, 3, 23, 55), date(2024, 6, 3), 61.5),
        (*flight_fields, datetime(2024, 6, 4, 0, 5), date(2024, 6, 4), None),
    ]
    assert sorted_rows(
        get_rejected_lines(files_df).select("line_number", "line_text", "reason")
    ) == [
        (6, lines[5], "bad_date"),
        (7, lines[6], "bad_value"),
        (8, lines[7], "field_count"),
    ]


def test_header_is_matched_once_per_file_and_each_line_is_split_once(spark, awkward):
    files_df = FleetTables(spark, awkward).files
    columns = stage_as_parquet(infer_columns(files_df), "columns")
    for df in (
        infer_columns(files_df),
        build_wide_readings(files_df, columns),
        parse_typed_fields(files_df, columns),
    ):
        _, per_line_plan = physical_plan(df).split("posexplode(lines")
        assert per_line_plan.count("split(line_text") == 1
        assert "slice(" not in per_line_plan and "array_position(" not in per_line_plan


def test_extra_fields_are_preserved_with_malformed_and_duplicate_files(spark):
    time = datetime(2024, 3, 5, 10)
    duplicate_file = sensor_file(
        "1-XY-AAA.csv", f"a;date;a;value;;z\n1;{time};2.5;;{time};\n1;never;hot;3;;"
    )
    files = [
        duplicate_file,
        duplicate_file,
        sensor_file("2-XY-BBB.csv", f"value;z;date;a\n7;x;{time};"),
        sensor_file("3-XY-BBB.csv", ";" * 200_000 + f"\n{time};1"),
        sensor_file("4-XY-BBB.csv", "date;value" + ";" * 200_000),
        sensor_file("5-XY-BBB.csv", ""),
        sensor_file("6-XY-BBB.csv", None),
        sensor_file(None, duplicate_file["content"]),
    ]
    files_df = create_local_dataframe(spark, files, SENSOR_FILES)
    columns = infer_columns(files_df)
    assert sorted_rows(columns) == [
        ("", 2, 1, "timestamp"),
        ("a", 5, 2, "double"),
        ("date", 3, 1, "timestamp"),
        ("value", 3, 1, "double"),
        ("z", 3, 1, "string"),
    ]
    assert parse_typed_fields(files_df, columns).count() == 16
    wide_df = build_wide_readings(files_df, columns, max_columns=3).orderBy("file_name")
    assert [
        tuple(row)
        for row in wide_df.select("a", "a_2", "date", "other_fields").collect()
    ] == [
        *[(1.0, 2.5, time, {"1:value": "", "1:": str(time), "1:z": ""})] * 2,
        (None, None, time, {"1:value": "7", "1:z": "x"}),
    ]


def test_reload_stores_each_data_line_exactly_once(spark, awkward, tmp_path):
    for _ in range(2):
        ingest.sensor_line_quarantine(spark, awkward, tmp_path)
    loader = SensorLoader(spark, str(tmp_path))
    data_lines, readings = (
        ingest.sensor_file_audit(spark, awkward)
        .groupBy()
        .sum("data_lines", "readings")
        .first()
    )
    assert (loader.readings.read().count(), loader.quarantine.read().count()) == (
        readings,
        data_lines - readings,
    )


@pytest.fixture(scope="module")
def statuses(spark, awkward):
    return dict(
        sorted_rows(
            ingest.sensor_file_audit(spark, awkward).select("file_name", "status")
        )
    )


@pytest.mark.parametrize(
    ("name", "status"),
    [
        ("upper-XY-AAA.CSV", "not_csv"),
        ("blank-XY-AAA.csv", "empty"),
        ("twice-XY-AAA.csv", "bad_header"),
        ("ab.csv", "bad_name"),
        ("header-only-XY-AAA.csv", "no_readings"),
        ("stranger-ZZ-ZZZ.csv", "unknown_aircraft"),
        ("late-header-XY-AAA.csv", "ok"),
    ],
)
def test_audit_reports_first_failed_check(statuses, name, status):
    assert statuses[name] == status
