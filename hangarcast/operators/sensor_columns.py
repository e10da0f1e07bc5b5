"""Schema inference and typed parsing for all sensor fields, matched by header name across file layouts."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from hangarcast.functions.text import as_number, as_time
from hangarcast.operators.sensor_lines import data_lines

# Parser for each candidate column type, narrowest first. Each returns null if the field can't be parsed.
TYPE_PARSERS = {
    "bigint": lambda field: when(
        field.rlike(r"\A-?[0-9]{1,18}\z"), field.try_cast("bigint")
    ),
    "double": as_number,
    "timestamp": as_time,
    "string": lambda field: nullif(field, lit("")),
}
# Types of the columns already parsed during line validation.
PARSED_COLUMN_TYPES = {"date": "timestamp", "value": "double"}
LINE_COLUMNS = ("file_name", "aircraftid", "line_number")
OTHER_FIELDS = "other_fields"


def _valid_lines(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    return data_lines(files, **per_file_columns).filter(col("reason").isNull())


def _occurrence_number(name: Column, place: Column) -> Column:
    """Count occurrences of `name` in the header up to and including the zero-based index `place`."""
    return place + 1 - size(array_remove(F.slice("column_names", 1, place + 1), name))


def _fields(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    # `fields` is never empty, but plain `posexplode` would make Spark add a non-empty check that splits the line again.
    fields = _valid_lines(files, **per_file_columns).select(
        "*", posexplode_outer("fields").alias("place", "field")
    )
    return fields.withColumn("column_name", get("column_names", "place"))


def infer_columns(files: DataFrame) -> DataFrame:
    """Return each header name with its `fields` count, maximum `repeats` in one header, and inferred `column_type`.

    The inferred type is the narrowest that fits all of the column's non-empty fields; `value` is always a double.
    """
    field, name = col("field"), col("column_name")
    known_types = [
        when(name == parsed_name, dtype)
        for parsed_name, dtype in PARSED_COLUMN_TYPES.items()
    ]
    needs_inference = ~name.isin(*PARSED_COLUMN_TYPES) & (field != "")
    candidate_types = [
        when(bool_and(when(needs_inference, parse(field).isNotNull())), dtype)
        for dtype, parse in TYPE_PARSERS.items()
    ]
    return (
        _fields(files, repeat_numbers=transform("column_names", _occurrence_number))
        .groupBy("column_name")
        .agg(
            count("*").alias("fields"),
            F.max(get("repeat_numbers", "place")).alias("repeats"),
            coalesce(*known_types, *candidate_types, lit("string")).alias(
                "column_type"
            ),
        )
    )


def parse_typed_fields(files: DataFrame, inferred_columns: DataFrame) -> DataFrame:
    """Return one row per reading and field, with the value in its `<type>_value` column; empty fields are null."""
    parsed_by_type = {
        dtype: parse(col("field")) for dtype, parse in TYPE_PARSERS.items()
    }
    for name, dtype in PARSED_COLUMN_TYPES.items():
        parsed_by_type[dtype] = when(col("column_name") == name, col(name)).otherwise(
            parsed_by_type[dtype]
        )
    values = [
        when(col("column_type") == dtype, value).alias(f"{dtype}_value")
        for dtype, value in parsed_by_type.items()
    ]
    column_number = (col("place") + 1).alias("column_number")
    fields = _fields(files).join(inferred_columns, "column_name")
    return fields.select(
        "file_name", "line_number", column_number, "column_name", "column_type", *values
    )


def build_wide_readings(
    files: DataFrame, inferred_columns: DataFrame, max_columns: int = 500
) -> DataFrame:
    """Return one row per reading with a typed column per header name, null where a file lacks that column.

    Names are normalized to lowercase letters, digits and `_`, with a numeric suffix for duplicates and collisions.
    The original header text is stored as the column comment. Fields outside the `max_columns` most frequent are kept
    as strings in the `other_fields` map, under keys such as `1:name`.
    """
    occurrences = inferred_columns.withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    )
    selected = (
        occurrences.orderBy(desc("fields"), "column_name", "repeat")
        .limit(max_columns)
        .collect()
    )
    selected.sort(
        key=lambda column: _normalize_column_name(column.column_name)
        != column.column_name
    )
    selected_keys = lit(
        [f"{column.repeat}:{column.column_name}" for column in selected]
    ).cast("array<string>")
    lines = _valid_lines(
        files,
        keys=transform(
            "column_names",
            lambda name, place: concat_ws(":", _occurrence_number(name, place), name),
        ),
        chosen_places=_header_indices(selected_keys),
        other_keys=array_except("keys", selected_keys),
        other_places=_header_indices(col("other_keys")),
    )

    typed_columns = []
    used_names = {*LINE_COLUMNS, OTHER_FIELDS}
    for index, column in enumerate(selected):
        if (
            column.repeat == 1
            and PARSED_COLUMN_TYPES.get(column.column_name) == column.column_type
        ):
            value = col(column.column_name)
        else:
            value = TYPE_PARSERS[column.column_type](
                get("fields", get("chosen_places", index))
            )
        name = _make_unique_name(_normalize_column_name(column.column_name), used_names)
        typed_columns.append(
            value.alias(name, metadata={"comment": column.column_name})
        )
        used_names.add(name)
    other_fields = map_from_arrays(
        "other_keys", transform("other_places", lambda place: get("fields", place))
    )
    return lines.select(*LINE_COLUMNS, *typed_columns, other_fields.alias(OTHER_FIELDS))


def _header_indices(lookup_keys: Column) -> Column:
    """Return the zero-based index of each lookup key in the header's `keys`, or -1 if it is missing."""
    return transform(
        lookup_keys, lambda key: array_position("keys", key).cast("int") - 1
    )


def _normalize_column_name(header: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", header.lower()) or "unnamed"


def _make_unique_name(name: str, used_names: set[str]) -> str:
    suffixed_names = (f"{name}_{suffix}" for suffix in range(2, len(used_names) + 2))
    return next(
        candidate
        for candidate in (name, *suffixed_names)
        if candidate not in used_names
    )
