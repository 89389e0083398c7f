import datetime

import pytest
from pyspark.sql import functions as F

from starcast.functions import metrics, profile_fields
from starcast.functions.values import readable_date, readable_number
from starcast.session import create_literal_df
from tests.made_up import INF, NAN


def assert_column_mapping(spark, column_fn, sql_type, cases):
    df = create_literal_df(spark, [(value,) for value in cases], {"value": sql_type})
    assert (
        dict(
            zip(
                cases,
                [row[0] for row in df.select(column_fn(F.col("value"))).collect()],
            )
        )
        == cases
    )


def test_number_parsing_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "4": 4.0,
        " 4.5  ": 4.5,
        "+3": 3.0,
        "-.5": -0.5,
        "4.": 4.0,
        "45E-1": 4.5,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "1e999",
        "4d",
        "4f",
        "0x1p2",
        "4\n",
        "\t4",
        "4 4",
        "4,5",
        "٤",
    ]
    assert_column_mapping(
        spark, readable_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_date_parsing_accepts_only_valid_year_month_day_strings(spark):
    valid_cases = {
        "2016-03-07": datetime.date(2016, 3, 7),
        "2016-2-29": datetime.date(2016, 2, 29),
    }
    invalid_inputs = [
        None,
        "",
        "2016",
        "2016-03",
        "2015-02-29",
        "2016-03-07 08:15",
        "2016-03-07T",
        " 2016-03-07",
        "16-3-7",
    ]
    assert_column_mapping(
        spark, readable_date, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_entry_and_category_counts_use_different_empty_list_sentinels(spark):
    shared_cases = {
        None: 0,
        " ": 1,
        "none": 1,
        "None ": 1,
        "a,": 2,
        "a, a": 2,
        ",,": 3,
        "é,ü": 2,
    }
    assert_column_mapping(
        spark, profile_fields.entry_count, "string", shared_cases | {"": 1, "None": 0}
    )
    assert_column_mapping(
        spark,
        profile_fields.category_count,
        "string",
        shared_cases | {"": 0, "None": 1},
    )


def test_error_buckets_include_lower_bound(spark):
    cases = {
        0.0: 0,
        0.999: 0,
        1.0: 1,
        3.999: 3,
        4.0: 4,
        6.5: 4,
        1e300: 4,
        INF: 4,
        None: None,
        NAN: None,
    }
    assert_column_mapping(spark, metrics.error_bucket, "double", cases)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6)], 1.0),
        ([(1, 3), (2, 1), (3, 2)], -0.5),
        ([(0.1, y) for y in range(50)], None),
        ([(1e9 + x, x) for x in range(5)], 1.0),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_is_null_unless_both_columns_have_nonzero_variance(
    spark, points, expected
):
    df = create_literal_df(spark, points, {"x": "double", "y": "double"}).repartition(7)
    assert df.agg(metrics.pearson(F.col("x"), F.col("y"))).first()[0] == pytest.approx(
        expected
    )
