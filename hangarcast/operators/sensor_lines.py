"""Parse the raw text of flight files.

Lines end in LF or CRLF and fields are delimited by `;`, without quoting or trimming. The first
non-empty line is the header, which must contain `date` and `value` exactly once each, in any order
and alongside any other columns. Every later non-empty line is a data line, which is either parsed
into a reading or rejected with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    replace,
    size,
    split,
    struct,
    when,
)

from hangarcast.functions.calendar import day_of
from hangarcast.functions.file_names import aircraft_id, flight_id, is_sensor_file
from hangarcast.functions.text import as_number, as_time
from hangarcast.sources.schemas import SENSOR_READINGS

SEPARATOR = ";"


def filter_sensor_files(files: DataFrame) -> DataFrame:
    return files.filter(is_sensor_file(col("file_name")))


def split_lines(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Explode each file into one row per line, with the file's `header` and `column_names`.

    `role` is `header`, `data`, or null for an empty line. An empty file yields one empty line.
    `per_file_columns` are header-derived columns, added in order and evaluated once per file.
    They are null for files with no valid header or no data lines, whose first line may be arbitrarily long garbage.
    """
    header = get(array_remove("lines", ""), 0)
    line = col("line_text")
    files = (
        files.withColumn(
            "lines", split(replace("content", lit("\r\n"), lit("\n")), "\n")
        )
        .withColumns({"aircraftid": aircraft_id(col("file_name")), "header": header})
        .withColumns(
            {
                "header_line": array_position("lines", col("header")),
                "column_names": split("header", SEPARATOR),
            }
        )
        .withColumns(
            {
                "date_field": _unique_field_index("date"),
                "value_field": _unique_field_index("value"),
            }
        )
    )
    has_data = has_valid_header() & (size(array_remove("lines", "")) > 1)
    for name, column in per_file_columns.items():
        files = files.withColumn(name, when(has_data, column))
    return (
        files.select("*", posexplode_outer("lines").alias("line_index", "line_text"))
        .withColumn("line_number", col("line_index").cast("bigint") + 1)
        .withColumn(
            "role",
            when(col("line_number") == col("header_line"), "header").when(
                line != "", "data"
            ),
        )
        .drop("content", "lines", "line_index", "header_line")
    )


def _unique_field_index(name: str) -> Column:
    """Return the zero-based index of `name` in the header, or null unless it occurs exactly once."""
    occurrences = size("column_names") - size(array_remove("column_names", name))
    return when(occurrences == 1, array_position("column_names", name) - 1).cast("int")


def has_valid_header() -> Column:
    """Check whether a `split_lines` row comes from a file whose header has exactly one `date` and one `value`."""
    return col("date_field").isNotNull() & col("value_field").isNotNull()


def parse_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`, `date`, `value` and a rejection `reason`, which is null for valid lines."""
    reason = (
        when(~has_valid_header(), "bad_header")
        .when(size("fields") != size("column_names"), "field_count")
        .when(col("date").isNull(), "bad_date")
        .when(col("value").isNull() & (get("fields", "value_field") != ""), "bad_value")
    )
    typed_columns = {
        "date": as_time(get("fields", "date_field")),
        "value": as_number(get("fields", "value_field")),
    }
    return (
        lines.withColumn("fields", split("line_text", SEPARATOR)).withColumns(
            typed_columns
        )
        # The generator blocks predicate pushdown, which would repeat the parsing in every downstream filter.
        .select(
            *lines.columns,
            "fields",
            inline(array(struct("date", "value", reason.alias("reason"))))
        )
    )


def data_lines(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Parse the data lines of the sensor files in `files`. See `split_lines` for `per_file_columns`."""
    return parse_fields(
        split_lines(filter_sensor_files(files), **per_file_columns).filter(
            col("role") == "data"
        )
    )


def parse_readings(files: DataFrame) -> DataFrame:
    """Return the valid lines in the `SENSOR_READINGS` schema."""
    return (
        data_lines(files).filter(col("reason").isNull()).select(*SENSOR_READINGS.names)
    )


def get_rejected_lines(files: DataFrame) -> DataFrame:
    """Return invalid data lines with their file, line number and first applicable rejection reason."""
    rejected = data_lines(files).filter(col("reason").isNotNull())
    return rejected.select(
        "file_name", "aircraftid", "line_number", "line_text", "reason"
    )


def parse_flight_readings(files: DataFrame) -> DataFrame:
    """Return the parsed readings with their flight ID, aircraft ID and calendar date."""
    return parse_readings(files).select(
        "file_name",
        flight_id(col("file_name")).alias("flightid"),
        "aircraftid",
        "date",
        day_of("date").alias("timeid"),
        "value",
    )
