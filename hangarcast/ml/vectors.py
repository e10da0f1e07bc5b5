"""Assemble feature columns into input vectors for the classifiers."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from hangarcast.domain import FEATURES, KEY_COLUMNS
from hangarcast.operators.matrix import is_complete


def build_assembler() -> VectorAssembler:
    """Build the feature assembler. It is saved with every pipeline, so each model records its feature order."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def assemble_features(matrix: DataFrame) -> DataFrame:
    """Return the complete rows with a single `features` vector column, without scaling or imputation."""
    return (
        build_assembler()
        .transform(matrix.filter(is_complete()))
        .select(*KEY_COLUMNS, "features", "label")
    )


def incomplete_rows(matrix: DataFrame) -> DataFrame:
    """Return the incomplete rows, with `missing_feature` naming the first null feature in vector order."""
    first_missing = coalesce(*(when(isnull(name), name) for name in FEATURES))
    return matrix.filter(~is_complete()).withColumn("missing_feature", first_missing)


def unpack_vectors(df: DataFrame) -> DataFrame:
    """Expand `features` into one column per element, for readability and for tools without vector support."""
    feature_cols = (
        col("entries")[index].alias(f"feature_{index}")
        for index in range(len(FEATURES))
    )
    return df.withColumn("entries", vector_to_array(col("features"))).select(
        *KEY_COLUMNS, *feature_cols, "label"
    )
