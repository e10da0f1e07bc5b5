"""Schema definitions for the fleet tables and schema validation for sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

SENSOR_READINGS = _build_schema(
    aircraftid=_TEXT, file_name=_TEXT, date=_TIME, value=_DOUBLE, landed_at=_TIME
)

SENSOR_FILES = _build_schema(file_name=_TEXT, landed_at=_TIME, content=_TEXT)

AIRCRAFT_UTILIZATION = _build_schema(
    aircraftid=_TEXT,
    timeid=_DAY,
    flightcycles=_LONG,
    flighthours=_DOUBLE,
    delayedminutes=_LONG,
    delays=_LONG,
    cancellations=_LONG,
    loaded_at=_TIME,
)

OPERATION_INTERRUPTION = _build_schema(
    event_id=_LONG,
    aircraftregistration=_TEXT,
    starttime=_TIME,
    subsystem=_TEXT,
    duration_minutes=_LONG,
    remark=_TEXT,
    recorded_at=_TIME,
)

MODEL_RUNS = _build_schema(
    run_id=_TEXT,
    experiment=_TEXT,
    batch_id=_TEXT,
    parent_run_id=_TEXT,
    run_name=_TEXT,
    family=_TEXT,
    seq=_INT,
    status=_TEXT,
    started_at=_TIME,
    params=MapType(_TEXT, _DOUBLE),
    area_under_pr=_DOUBLE,
    area_under_roc=_DOUBLE,
    best_model=BooleanType(),
)

TREE_NODE = _build_schema(
    tree=_INT,
    node=_INT,
    feature=_INT,
    threshold=_DOUBLE,
    negatives=_LONG,
    positives=_LONG,
)

SAVED_MODELS = _build_schema(
    run_id=_TEXT,
    family=_TEXT,
    name=_TEXT,
    version=_LONG,
    weights=ArrayType(_DOUBLE),
    nodes=ArrayType(TREE_NODE),
)

PREDICTION_LOG = _build_schema(
    aircraftid=_TEXT, timeid=_DAY, family=_TEXT, score=_DOUBLE, scored_at=_TIME
)


class SchemaError(ValueError):
    """Raised when a source column is missing or can't be safely cast to its expected type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str], source_name: str
) -> DataFrame:
    """Select `columns` and cast them to their `schema` types, or raise a `SchemaError` listing every mismatch."""
    dtypes = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name in columns:
        expected = schema[name].dataType
        if name not in dtypes:
            errors.append(f"{name} is missing")
        elif not _is_safe_cast(dtypes[name], expected):
            errors.append(
                f"{name} is {dtypes[name].simpleString()}, expected {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source_name}: " + "; ".join(errors))
    # Cast only when types differ: even a no-op cast on a VARCHAR column blocks predicate pushdown to the database.
    casts = {
        name: col(name).cast(schema[name].dataType)
        for name in columns
        if dtypes[name] != schema[name].dataType
    }
    return df.select(*(casts.get(name, col(name)).alias(name) for name in columns))


def _is_safe_cast(actual: DataType, expected: DataType) -> bool:
    if expected == _DOUBLE:
        return isinstance(actual, NumericType)
    if expected == _LONG:
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    if expected == _TIME:
        return isinstance(actual, (TimestampNTZType, TimestampType, DateType))
    return actual == expected
