"""Tests that splits preserve all rows, have the expected sizes and are independent of input partitioning."""

from functools import partial
from math import sqrt

import pytest
from pyspark.sql.functions import col, count_distinct, date_add, lit, month

from hangarcast.operators import splits
from hangarcast.plans import models
from hangarcast.sources.stored_table import StoredTable
from tests.compare import assert_results_equal


def test_three_way_split(spark, medium_fleet, medium_matrix, tmp_path):
    result = models.train_validation_test_split(spark, medium_fleet, tmp_path)
    assert_results_equal(result.drop("split_name"), medium_matrix)
    assert_results_equal(
        StoredTable(spark, tmp_path).read(["test"]), result.where("split_name = 'test'")
    )

    days = result.select(
        "aircraftid", "timeid", month("timeid").alias("month"), "label", "split_name"
    )
    days = days.distinct().toPandas()
    assert not days.duplicated(["aircraftid", "timeid"]).any()
    for group in [
        days,
        *(
            stratum
            for column in ("label", "month")
            for _, stratum in days.groupby(column)
        ),
    ]:
        fractions = group["split_name"].value_counts(normalize=True).to_dict()
        assert fractions == pytest.approx(
            {"fit": 0.64, "validation": 0.16, "test": 0.2}, abs=2.5 / sqrt(len(group))
        )


def test_aircraft_split(spark, medium_fleet, medium_matrix, tmp_path):
    aircraft = (
        models.aircraft_holdout_split(spark, medium_fleet, tmp_path)
        .toPandas()
        .set_index("aircraftid")
    )
    expected = medium_matrix.to_pandas().groupby("aircraftid")["label"]
    assert aircraft.index.is_unique
    assert aircraft["matrix_rows"].to_dict() == expected.size().to_dict()
    assert aircraft["positives"].to_dict() == expected.sum().to_dict()
    assert_results_equal(
        StoredTable(spark, tmp_path).read().drop("split_name"), medium_matrix
    )


@pytest.fixture
def large_fleet(spark):
    day = date_add(lit("2024-01-01"), (col("id") / 2003).cast("int"))
    return spark.range(6009).select(
        (col("id") % 2003).cast("string").alias("aircraftid"), day.alias("timeid")
    )


@pytest.mark.parametrize(
    "divide", [splits.split_train_test, splits.split_fit_validation_test]
)
@pytest.mark.parametrize("unit", [splits.AIRCRAFT_KEY, splits.AIRCRAFT_DAY_KEY])
def test_split_assignment_is_stable_under_filtering_and_repartitioning(
    large_fleet, divide, unit
):
    split = partial(divide, unit=unit)
    predicate = col("aircraftid").startswith("1") & (col("timeid") < "2024-01-03")
    assert_results_equal(
        split(large_fleet.where(predicate).repartition(5)),
        split(large_fleet).where(predicate),
    )
    assert split(large_fleet).where(
        "split_name = 'test'"
    ).count() / 6009 == pytest.approx(0.2, abs=0.03)


def test_fold_sizes_differ_by_at_most_one_aircraft(large_fleet, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = (
        splits.assign_folds(large_fleet, 5)
        .groupBy("fold")
        .agg(count_distinct("aircraftid"))
    )
    assert dict(sizes.collect()) == {1: 401, 2: 401, 3: 401, 4: 400, 5: 400}
