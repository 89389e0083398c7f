"""Tests for the saved model lifecycle: tuning, training, loading, scoring new data and replacement.

Delivered lines are synthetic.
"""

from dataclasses import replace

import pytest
from starcast.operators.boosting import TreeSettings
from starcast.operators.features import Lookups, attach_features, cast_pairs
from starcast.plans.features_sql import COLD_START_MEAN_FEATURES, STATE_FEATURE
from starcast.plans.updates_sql import REFRESH_FEATURE_TABLE
from starcast.sources.deliveries import TablesWithDeliveries
from starcast.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.made_up import lines, pairs, write_tables

SINGLE_TREE_SETTINGS = TreeSettings(
    n_trees=1, max_depth=2, min_leaf_rows=1, row_share=1.0, input_share=1.0
)


def test_retraining_features_match_refreshed_feature_table(spark, awkward_tables):
    raw = Tables(spark, awkward_tables)
    df = attach_features(
        cast_pairs(raw["train_pairs"]),
        Lookups.derive(TablesWithDeliveries(raw), with_reviews=True),
    )
    assert_matches_sql(
        df, f"SELECT * EXCLUDE (touched) FROM ({REFRESH_FEATURE_TABLE})", awkward_tables
    )
