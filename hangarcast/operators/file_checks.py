"""Validate landed files so that misnamed or corrupt ones aren't silently dropped from the matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    posexplode,
    size,
    split,
    when,
)

from hangarcast.functions.file_names import is_registration, is_sensor_file
from hangarcast.functions.text import infer_field_type
from hangarcast.operators import sensor_lines
from hangarcast.operators.joins import lookup_join
from hangarcast.operators.utilization import known_aircraft

# Maps each field type to the report column that holds its count.
KIND_COLUMNS = {
    "empty": "empties",
    "integer": "integers",
    "decimal": "decimals",
    "timestamp": "timestamps",
    "text": "other_texts",
}


def audit_files(files: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return one row per file with its first failed check (or `ok`) and a summary of its parsed readings."""
    is_csv = is_sensor_file(col("file_name"))
    files_to_parse = files.withColumn("content", when(is_csv, col("content")))
    is_data = col("role") == "data"
    reading_time = when(is_data & col("reason").isNull(), col("date"))
    file_stats = (
        sensor_lines.parse_fields(sensor_lines.split_lines(files_to_parse))
        .groupBy("file_name", when(is_csv, col("aircraftid")).alias("aircraftid"))
        .agg(
            bool_or(col("header").isNotNull()).alias("has_header"),
            bool_or(sensor_lines.has_valid_header()).alias("has_valid_header"),
            count_if(is_data).alias("data_lines"),
            count(reading_time).alias("readings"),
            F.min(reading_time).alias("first_reading"),
            F.max(reading_time).alias("last_reading"),
        )
    )
    status = (
        when(~is_csv, "not_csv")
        .when(~col("has_header"), "empty")
        .when(~col("has_valid_header"), "bad_header")
        .when(~is_registration(col("aircraftid")), "bad_name")
        .when(col("readings") == 0, "no_readings")
        .when(col("is_known").isNull(), "unknown_aircraft")
        .otherwise("ok")
    )
    return lookup_join(
        file_stats, known_aircraft(utilization), ["aircraftid"], "left"
    ).select(
        "file_name",
        "aircraftid",
        status.alias("status"),
        "data_lines",
        "readings",
        "first_reading",
        "last_reading",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count the fields of each type per header layout and column, and infer the column's data type."""
    cells = (
        sensor_lines.split_lines(sensor_lines.filter_sensor_files(files))
        .filter(col("role").isNotNull())
        .withColumn("fields", split("line_text", sensor_lines.SEPARATOR))
        .select(
            "header",
            "role",
            posexplode(when(size("fields") == size("column_names"), col("fields"))),
        )
    )
    field_type = when(col("role") == "header", "name").otherwise(
        infer_field_type(col("col"))
    )
    type_counts = (
        cells.withColumn("kind", field_type)
        .groupBy("header", "pos")
        .agg(
            count_if(col("kind") == "name").alias("files"),
            *(
                count_if(col("kind") == type_name).alias(column)
                for type_name, column in KIND_COLUMNS.items()
            ),
        )
    )
    numeric_count = col("integers") + col("decimals")
    non_empty_count = numeric_count + col("timestamps") + col("other_texts")
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(col("integers") == non_empty_count, "bigint")
        .when(numeric_count == non_empty_count, "double")
        .when(col("timestamps") == non_empty_count, "timestamp")
        .otherwise("string")
    )
    return type_counts.select(
        "header",
        (col("pos") + 1).alias("column_number"),
        get(split("header", sensor_lines.SEPARATOR), "pos").alias("column_name"),
        "files",
        *KIND_COLUMNS.values(),
        inferred_type.alias("inferred_type"),
    )
