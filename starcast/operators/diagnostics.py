"""Data quality checks and profiling statistics for validating the data before training."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.metrics import clamp, pearson
from starcast.functions.values import readable_date, readable_number, sql_number
from starcast.operators.features import SCORE, TRAIN, RawRecords
from starcast.operators.reports import build_summary_report, union_with_label
from starcast.operators.scaling import Scaler
from starcast.schemas import BUSINESS_KEY, COMPLIMENTS, PAIR_KEY, PHOTO_LABELS, USER_KEY

# The rank error of an approximate quantile is at most 1 / ACCURACY + 1 / (2 * POINTS) of the rows, or 0.06%.
QUANTILE_ACCURACY = 5_000
QUANTILE_POINTS = 1_250
QUANTILE_SALTS = 256
# A HyperLogLog sketch with 2 ** 13 registers has a standard error of about 1.1%.
SKETCH_LOG_SIZE = 13

_SOURCES_BY_KEY = {
    USER_KEY: ("user_records",),
    BUSINESS_KEY: ("business_records", "photos"),
    PAIR_KEY: ("reviews", "tips"),
}


def validation_rules() -> dict[str, dict[str, Column]]:
    """Return each table's validation rules as a mapping from rule name to failure condition."""

    def any_null(*columns: str) -> Column:
        return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))

    def is_invalid_number(column: str) -> Column:
        return readable_number(F.col(column)).isNull()

    return {
        "user_records": {
            "user_stars": is_invalid_number("average_stars"),
            "user_lists": any_null("elite", "friends"),
            "user_compliments": any_null(*COMPLIMENTS),
            "user_date": readable_date(F.col("member_since")).isNull(),
        },
        "business_records": {"business_stars": is_invalid_number("stars")},
        "reviews": {"review_values": any_null("stars", "useful", "funny", "cool")},
        "tips": {"tip_likes": any_null("likes")},
        "photos": {
            "photo_label": any_null("label") | ~F.col("label").isin(*PHOTO_LABELS)
        },
        "train_pairs": {"train_rating": is_invalid_number("rating")},
        "score_pairs": {"score_rating": is_invalid_number("rating")},
    }


def count_failures(
    raw: RawRecords, rules: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count the checked and failed rows for each rule, in a single pass over each table."""
    reports = [
        build_summary_report(
            raw[table],
            [
                {
                    "rule_name": name,
                    "n_checked": F.count("*"),
                    "n_failed": F.count_if(failure_condition),
                }
                for name, failure_condition in table_rules.items()
            ],
        )
        for table, table_rules in rules.items()
    ]
    return reduce(DataFrame.union, reports)


def compute_key_coverage(raw: RawRecords) -> DataFrame:
    """Count the training and scoring rows that have a matching key in each source table.

    Tables that share a key are unioned and aggregated by that key, which avoids a potentially skewed join.
    """
    pair_sets = {TRAIN: raw["train_pairs"], SCORE: raw["score_pairs"]}
    reports = []
    for key, sources in _SOURCES_BY_KEY.items():
        tables = pair_sets | {source: raw[source] for source in sources}
        key_counts = (
            union_with_label(
                "origin", {name: df.select(*key) for name, df in tables.items()}
            )
            .groupBy(*key)
            .agg(*[F.expr(f"count_if(origin = '{name}') AS {name}") for name in tables])
        )
        report_rows = [
            {
                "pair_set": pair_set,
                "source_table": source,
                "n_rows": F.expr(f"coalesce(sum({pair_set}), 0)"),
                "n_matched": F.expr(
                    f"coalesce(sum({pair_set}) FILTER (WHERE {source} > 0), 0)"
                ),
                "n_missing_keys": F.expr(f"count_if({pair_set} > 0 AND {source} = 0)"),
            }
            for pair_set in pair_sets
            for source in sources
        ]
        reports.append(build_summary_report(key_counts, report_rows))
    return reduce(DataFrame.union, reports)


def compute_range_drift(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Report each input's null count and mean per ``pair_set``, and count scoring values outside the scaler bounds."""
    low, high = [
        F.lit(list(bounds)).cast("array<double>")[F.col("place")]
        for bounds in zip(*scaler.bounds.values())
    ]
    value = F.col("value")
    is_train = F.col("pair_set") == TRAIN
    stats = (
        features.selectExpr(
            "pair_set",
            f"posexplode({_numeric_array_sql(scaler.inputs)}) AS (place, value)",
        )
        .groupBy("place")
        .agg(
            F.count_if(is_train & value.isNull()).alias("train_nulls"),
            F.count_if(~is_train & value.isNull()).alias("score_nulls"),
            F.avg(F.when(is_train, value)).alias("train_mean"),
            F.avg(F.when(~is_train, value)).alias("score_mean"),
            F.count_if(~is_train & (value < low)).alias("n_below"),
            F.count_if(~is_train & (value > high)).alias("n_above"),
        )
    )
    return _label_by_position(stats, {"feature": scaler.inputs})


def correlations(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over the rows where both are non-null."""
    left_columns, right_columns = zip(*column_pairs)
    columns = sorted({*left_columns, *right_columns})
    index_pairs_sql = ", ".join(
        f"struct({columns.index(a)} AS a, {columns.index(b)} AS b)"
        for a, b in column_pairs
    )
    stats = (
        df.selectExpr(f"{_numeric_array_sql(columns)} AS numbers")
        .selectExpr("numbers", f"posexplode(array({index_pairs_sql})) AS (place, pair)")
        .selectExpr("place", "numbers[pair.a] AS x", "numbers[pair.b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("place")
        .agg(
            F.count("*").alias("n_rows"),
            pearson(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    return _label_by_position(
        stats, {"feature_a": left_columns, "feature_b": right_columns}
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return correlations(df, list(combinations(columns, 2)))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of each given column, using bounded-size sketches."""
    values = df.selectExpr(
        f"posexplode({_numeric_array_sql(columns)}) AS (place, value)"
    )
    estimates = _estimate_quantiles(
        values, "place", "value", percentiles
    ).withColumnRenamed("n_rows", "n_values")
    return _explode_percentiles(
        _label_by_position(estimates, {"feature": columns}), percentiles
    )


def group_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of ``value_col`` for each group."""
    return _explode_percentiles(
        _estimate_quantiles(df, group_col, value_col, percentiles), percentiles
    )


def distinct_users_per_business(reviews: DataFrame) -> DataFrame:
    """Count reviews and approximate distinct users per business. HLL sketches stay small at low cardinality."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_LOG_SIZE)
    )
    return (
        reviews.groupBy("business_id")
        .agg(F.count("*").alias("n_reviews"), estimate.alias("n_reviewers"))
        .withColumn(
            "n_reviewers", clamp(F.col("n_reviewers"), F.lit(1), F.col("n_reviews"))
        )
    )


def _numeric_array_sql(columns: Sequence[str]) -> str:
    """Build SQL that packs the columns into an array of doubles.

    Grouping by array position is faster than computing hundreds of separate aggregate columns.
    """
    return f"array({', '.join(f'double({name})' for name in columns)})"


def _label_by_position(
    stats: DataFrame, labels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per position in ``labels``, left-joined to ``stats`` with missing counts set to 0."""
    label_arrays = [
        F.split(F.lit(",".join(names)), ",").alias(column)
        for column, names in labels.items()
    ]
    labels_df = stats.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*label_arrays))
    )
    count_columns = [name for name, dtype in stats.dtypes if dtype == "bigint"]
    report = labels_df.selectExpr("pos AS place", "col.*").join(
        F.broadcast(stats), "place", "left"
    )
    return report.fillna(0, count_columns).drop("place")


def _estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's ``n_rows`` and quantile ``estimates`` with a salted two-stage aggregation.

    On its own, ``percentile_approx`` would merge all partial sketches in one task per group. Here each salt bucket
    merges its own sketches and reduces them to evenly spaced quantile points, which are then ranked with the
    bucket's row count as their weight.
    """
    fractions_sql = ", ".join(
        sql_number((i + 0.5) / QUANTILE_POINTS) for i in range(QUANTILE_POINTS)
    )
    summary = F.expr(
        f"percentile_approx({value_col}, array({fractions_sql}), {QUANTILE_ACCURACY}) AS points"
    )
    points = (
        df.filter(F.isnotnull(value_col))
        .withColumn("salt", F.spark_partition_id() % QUANTILE_SALTS)
        .groupBy(group_col, "salt")
        .agg(F.count("*").alias("weight"), summary)
        .selectExpr(group_col, "weight", "explode(points) AS point")
    )
    group_window = Window.partitionBy(group_col)
    rank = (
        F.sum("weight").over(group_window.orderBy("point"))
        * 100
        / F.sum("weight").over(group_window)
    )
    estimates = F.array(
        *[
            F.expr(f"min(point) FILTER (WHERE rank >= {percentile})")
            for percentile in percentiles
        ]
    )
    n_rows = F.expr(f"sum(weight) DIV {QUANTILE_POINTS} AS n_rows")
    return (
        points.withColumn("rank", rank)
        .groupBy(group_col)
        .agg(n_rows, estimates.alias("estimates"))
    )


def _explode_percentiles(summaries: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    stack_args = ", ".join(
        f"{percentile}, estimates[{i}]" for i, percentile in enumerate(percentiles)
    )
    group_col, count_col, _ = summaries.columns
    unpivoted = summaries.selectExpr(
        group_col,
        count_col,
        f"stack({len(percentiles)}, {stack_args}) AS (pct, estimate)",
    )
    return unpivoted.select(group_col, "pct", count_col, "estimate")
