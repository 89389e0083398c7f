"""Jobs that build the feature table, impute cold-start values, and scale the model inputs."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import features, profiles, scaling
from starcast.operators.features import (
    ColdStart,
    InputRecipe,
    Lookups,
    attach_features,
    cast_pairs,
)
from starcast.operators.history import attach_review_history
from starcast.operators.reports import with_run_metrics
from starcast.operators.scaling import Scaler
from starcast.schemas import PAIR_KEY
from starcast.scratch import materialize, materialize_and_measure
from starcast.sources.store import Store, StoredTable
from starcast.sources.tables import Tables

SCALING_BOUNDS = StoredTable("scaling_bounds", scaling.BOUNDS_SCHEMA, ("feature",))


def build_training_inputs(tables: Tables) -> DataFrame:
    """Return the training pairs with their model inputs and rating."""
    return attach_features(cast_pairs(tables["train_pairs"]), Lookups.derive(tables))


def build_train_and_score_inputs(tables: Tables) -> DataFrame:
    """Return training and scoring pairs with their model inputs and rating, materialized to avoid recomputation."""
    return materialize(
        attach_features(features.union_pair_sets(tables), Lookups.derive(tables))
    )


def feature_table(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = profiles.DEFAULT_AS_OF,
    cold_start: ColdStart = ColdStart(),
) -> DataFrame:
    """Join review, user, business, tip and photo features to each training row, using defaults for unmatched keys."""
    tables = Tables(spark, tables_dir)
    lookups = InputRecipe(as_of, cold_start).lookups(tables, with_reviews=True)
    return attach_features(cast_pairs(tables["train_pairs"]), lookups)


def state_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the business's state index to each training and scoring row, using the same encoding for both sets."""
    tables = Tables(spark, tables_dir)
    return profiles.attach_state(
        features.union_pair_sets(tables).drop("rating"), tables["business_records"]
    )


def review_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add user and business review aggregates to each training and scoring row.

    The pair's own reviews are excluded to avoid target leakage.
    """
    tables = Tables(spark, tables_dir)
    return attach_review_history(
        features.union_pair_sets(tables).drop("rating"), tables["reviews"]
    )


def cold_start_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the global mean user and business star ratings, which are better cold-start defaults than a constant."""
    return features.dataset_mean_stars(Tables(spark, tables_dir))


def cold_start_mean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each scoring row's profile star ratings, imputing global means for unknown users and businesses."""
    tables = Tables(spark, tables_dir)
    stars_df = features.attach_profile_stars(
        tables["score_pairs"], tables, ColdStart.from_averages(tables)
    )
    return stars_df.select(
        "line_no",
        *PAIR_KEY,
        "user_known",
        "business_known",
        "usr_avg_stars",
        "bus_avg_stars"
    )


def minmax_fit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store each model input's min and max over the training set, for use by ``Scaler.from_bounds``."""
    bounds_df = scaling.compute_input_bounds(
        build_training_inputs(Tables(spark, tables_dir))
    )
    return Store.at(spark, output_dir, "scaling").replace(SCALING_BOUNDS, bounds_df)


def minmax_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale the scoring set's model inputs using bounds fitted on the training set."""
    train_df, score_df = features.split_pair_sets(
        build_train_and_score_inputs(Tables(spark, tables_dir))
    )
    return Scaler.fit(train_df).transform(score_df.drop("rating"))


def assemble_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a model-agnostic training matrix with a scaled input array and rating for each rated training row.

    The number of unrated rows is reported in the result's ``figures``.
    """
    unrated_count = F.count_if(F.isnull("rating"))
    train_df, metrics = materialize_and_measure(
        build_training_inputs(Tables(spark, tables_dir)).drop(*PAIR_KEY),
        unrated=unrated_count,
    )
    matrix_df = features.filter_rated(train_df).select(
        "line_no", Scaler.fit(train_df).packed().alias("inputs"), "rating"
    )
    return with_run_metrics(matrix_df, n_unrated=metrics["unrated"])
