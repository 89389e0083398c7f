"""Incremental merges of new records into stored results.

Each function takes a stored table and incoming data, and returns only the changed rows, ready for an upsert.
The stored table is first filtered to the incoming keys, so a small batch avoids a full scan and shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.activity import sum_by_key, photo_features
from starcast.operators.features import Lookups
from starcast.operators.keyed import join_lookup, semi_join_with_pushdown
from starcast.schemas import BUSINESS_KEY, FEATURES, PAIR_KEY, USER_KEY

# Lineage columns of a stored profile. ``line_no`` is null until an incoming record replaces the profile.
PROFILE_HISTORY_SCHEMA = {"outcome": "string", "line_no": "bigint"}


def mark_as_initial_load(profiles: DataFrame) -> DataFrame:
    """Mark profiles as part of the initial load, so that any incoming record supersedes them."""
    return profiles.withColumns(
        {"outcome": F.lit("kept"), "line_no": F.lit(None).cast("bigint")}
    )


def get_profile_upserts(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming profiles that are new or supersede stored ones, marked ``updated`` or ``inserted``.

    Precedence is by ``line_no`` rather than arrival order, so batches may be replayed or arrive out of order.
    """
    existing = semi_join_with_pushdown(stored, incoming, key).selectExpr(
        *key, "outcome AS _outcome", "line_no AS _line_no"
    )
    return (
        join_lookup(incoming, existing, key)
        .filter("_line_no IS NULL OR line_no > _line_no")
        .selectExpr(
            *incoming.columns,
            "if(_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
    )


def merge_totals(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the stored and incoming totals for the keys in ``incoming``."""
    return sum_by_key(key, semi_join_with_pushdown(stored, incoming, key), incoming)


def recompute_photo_features(label_totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute photo features for the businesses in ``changes`` from the current totals of all their labels."""
    return photo_features(
        semi_join_with_pushdown(
            label_totals, changes.select("business_id").distinct(), BUSINESS_KEY
        )
    )


def update_affected_features(stored: DataFrame, changes: Lookups) -> DataFrame:
    """Return the feature rows affected by changed lookup rows, with the new values applied."""
    # Join users between the two business lookups: Spark cannot split a hot key across consecutive joins on that key.
    lookup_tables = [
        (changes.businesses, BUSINESS_KEY),
        (changes.users, USER_KEY),
        (changes.photos, BUSINESS_KEY),
        (changes.pairs, PAIR_KEY),
    ]
    df, replacements = stored, {}
    for i, (lookup, key) in enumerate(lookup_tables):
        feature_columns = [
            name for name in lookup.columns if name in FEATURES and name not in key
        ]
        df = join_lookup(
            df, lookup.select(*key, F.struct(*feature_columns).alias(f"_new_{i}")), key
        )
        replacements |= {
            name: F.expr(f"nvl2(_new_{i}, _new_{i}.{name}, {name})")
            for name in feature_columns
        }
    return (
        df.filter(
            " OR ".join(f"_new_{i} IS NOT NULL" for i in range(len(lookup_tables)))
        )
        .withColumns(replacements)
        .select(*stored.columns)
    )
