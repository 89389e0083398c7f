"""Build the feature table by joining user, business and pair-level features to each user-business pair."""

import datetime
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.values import readable_number
from starcast.operators import activity, profiles
from starcast.operators.keyed import (
    Defaults,
    join_lookup,
    build_pushdown_filter,
    with_defaults,
)
from starcast.operators.reports import union_with_label
from starcast.schemas import (
    BUSINESS_KEY,
    FEATURES,
    MODEL_INPUTS,
    PAIR_KEY,
    PHOTO_FEATURES,
    STATE_FEATURE,
    USER_KEY,
)
from starcast.scratch import materialize
from starcast.session import run_concurrently

TRAIN, SCORE = "train", "score"

MAX_BROADCAST_ID_BYTES = 64 * 1024**2

# Defaults for pairs with no matching row in a source table. Unlisted features default to null.
NEUTRAL_STARS = 3.5
REVIEW_DEFAULTS = {"useful": 0, "funny": 0, "cool": 0}
USER_DEFAULTS = {
    "usr_review_count": 0,
    "usr_fans": 0,
    "num_elite": 0,
    "num_friends": 0,
    "usr_avg_comp": 0,
}
BUSINESS_DEFAULTS = {"bus_review_count": 0, "state_id": profiles.UNKNOWN_STATE_ID}
TIP_DEFAULTS = {"likes": 0, "upvotes": 0}
PHOTO_DEFAULTS = {"num_cat": 0, "num_img": 0}


class RawRecords(Protocol):
    """Access to raw tables by name, implemented by ``Tables`` and ``DatasetFolder``."""

    record_order: str

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ColdStart:
    """Default star ratings for users and businesses without a record."""

    user_stars: float = NEUTRAL_STARS
    business_stars: float = NEUTRAL_STARS

    @classmethod
    def from_averages(cls, raw: RawRecords) -> "ColdStart":
        """Use the dataset's mean star ratings, falling back to ``NEUTRAL_STARS`` where there are none."""
        means = dataset_mean_stars(raw).first()
        return cls(
            *[
                NEUTRAL_STARS if mean is None else mean
                for mean in (means.user_mean, means.business_mean)
            ]
        )

    @property
    def user_defaults(self) -> Defaults:
        return USER_DEFAULTS | {"usr_avg_stars": self.user_stars}

    @property
    def business_defaults(self) -> Defaults:
        return BUSINESS_DEFAULTS | {"bus_avg_stars": self.business_stars}


# Long-run, site-wide mean star ratings of users and businesses.
SITE_AVERAGES = ColdStart(user_stars=3.76, business_stars=3.75)


@dataclass(frozen=True)
class Lookups:
    """Feature lookup tables, each with one row per key, and cold-start ratings for unknown ids."""

    users: DataFrame
    businesses: DataFrame
    photos: DataFrame
    pairs: DataFrame
    cold_start: ColdStart = ColdStart()

    @classmethod
    def derive(
        cls,
        raw: RawRecords,
        as_of: datetime.date = profiles.DEFAULT_AS_OF,
        with_reviews: bool = False,
    ) -> "Lookups":
        """Build the lookup tables from raw records.

        Reviews are the largest table and provide no model inputs, so they are read only if ``with_reviews`` is set.
        """
        totals = activity.pair_totals(
            raw["reviews"] if with_reviews else None, raw["tips"]
        )
        return cls(
            users=user_lookup(raw, as_of),
            businesses=business_lookup(raw),
            photos=activity.photo_features(activity.label_totals(raw["photos"])),
            pairs=activity.pair_features(totals).drop("n_reviews"),
        )

    def materialized(self) -> "Lookups":
        """Materialize the lookup tables, sorted by key within partitions, for jobs that join them repeatedly."""
        writes = [
            partial(materialize, lookup.sortWithinPartitions(*key))
            for lookup, key in self._keyed_sides()
        ]
        return Lookups(
            *run_concurrently(self.users.sparkSession, writes), self.cold_start
        )

    def narrowed_to(self, pairs: DataFrame) -> "Lookups":
        """Filter the lookup tables to the keys in a small batch of pairs, avoiding full table scans.

        If the batch's ids are estimated to be too large to broadcast, the tables are returned unfiltered.
        """
        ids = pairs.select(*PAIR_KEY)
        [n_bytes] = ids.selectExpr(
            "sum(octet_length(user_id) + octet_length(business_id) + 64)"
        ).first()
        if (n_bytes or 0) > MAX_BROADCAST_ID_BYTES:
            return self
        filters = {column: build_pushdown_filter(ids, column) for column in PAIR_KEY}
        filtered_lookups = [
            df.filter(filters[key[0]]).join(F.broadcast(ids), [*key], "left_semi")
            for df, key in self._keyed_sides()
        ]
        return Lookups(*filtered_lookups, self.cold_start)

    def _keyed_sides(self) -> list[tuple[DataFrame, tuple[str, ...]]]:
        tables = (self.users, self.businesses, self.photos, self.pairs)
        return list(zip(tables, (USER_KEY, BUSINESS_KEY, BUSINESS_KEY, PAIR_KEY)))


@dataclass(frozen=True)
class InputRecipe:
    """Settings for deriving model inputs from raw records, which must match between training and scoring.

    If ``states``, an index from state to id, is set, the business's ``state_id`` is an additional input. States
    missing from the index get the same ``state_id`` as an unknown business.
    """

    as_of: datetime.date = profiles.DEFAULT_AS_OF
    cold_start: ColdStart = ColdStart()
    states: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        raw: RawRecords,
        as_of: datetime.date = profiles.DEFAULT_AS_OF,
        cold_start: ColdStart | None = ColdStart(),
        with_state: bool = False,
    ) -> "InputRecipe":
        """Fit the settings to ``raw``, using the dataset's mean star ratings if ``cold_start`` is None."""
        states = (
            profiles.build_value_index(raw["business_records"], "state")
            if with_state
            else None
        )
        return cls(as_of, cold_start or ColdStart.from_averages(raw), states)

    @property
    def inputs(self) -> tuple[str, ...]:
        return MODEL_INPUTS if self.states is None else (*MODEL_INPUTS, *STATE_FEATURE)

    def lookups(self, raw: RawRecords, with_reviews: bool = False) -> Lookups:
        lookups = replace(
            Lookups.derive(raw, self.as_of, with_reviews), cold_start=self.cold_start
        )
        if self.states is None:
            return lookups
        business_states = profiles.get_latest_business_fields(
            raw["business_records"], "state", order=raw.record_order
        )
        state_ids = join_lookup(
            business_states, self.states, ["state"], BUSINESS_DEFAULTS
        ).drop("state")
        return replace(
            lookups, businesses=lookups.businesses.join(state_ids, "business_id")
        )


def user_lookup(
    raw: RawRecords, as_of: datetime.date = profiles.DEFAULT_AS_OF
) -> DataFrame:
    users = profiles.cast_users(raw["user_records"])
    return profiles.user_profiles(users, as_of, raw.record_order).drop(raw.record_order)


def business_lookup(raw: RawRecords) -> DataFrame:
    businesses = profiles.cast_businesses(raw["business_records"])
    return profiles.business_profiles(businesses, raw.record_order).drop(
        raw.record_order
    )


def dataset_mean_stars(raw: RawRecords) -> DataFrame:
    users = raw["user_records"]
    businesses = raw["business_records"]
    return profiles.mean_stars(
        profiles.cast_users(users),
        profiles.cast_businesses(businesses),
        raw.record_order,
    )


def cast_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Cast ``rating`` to a number, using null if the value cannot be parsed or the column is missing."""
    rating = (
        readable_number(F.col("rating"))
        if "rating" in raw_pairs.columns
        else F.lit(None).cast("double")
    )
    return raw_pairs.withColumn("rating", rating)


def filter_rated(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("rating").isNotNull())


def union_pair_sets(raw: RawRecords) -> DataFrame:
    """Union and cast the training and scoring pairs, so that the lookup tables are built and joined only once."""
    return cast_pairs(
        union_with_label(
            "pair_set", {TRAIN: raw["train_pairs"], SCORE: raw["score_pairs"]}
        )
    )


def split_pair_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``pair_set`` into training and scoring rows."""
    train, score = [
        df.filter(F.col("pair_set") == name).drop("pair_set") for name in (TRAIN, SCORE)
    ]
    return train, score


def attach_features(pairs: DataFrame, lookups: Lookups) -> DataFrame:
    """Join features to every row of ``pairs``, placing them after its own columns in feature table order.

    There is one join per join key, and the widest lookup is joined last to minimize the data shuffled.
    """
    df = join_lookup(pairs, lookups.pairs, PAIR_KEY, REVIEW_DEFAULTS | TIP_DEFAULTS)
    business_defaults = {**lookups.cold_start.business_defaults, **PHOTO_DEFAULTS}
    df = join_lookup(
        df, join_business_features(lookups), BUSINESS_KEY, business_defaults
    )
    df = join_lookup(df, lookups.users, USER_KEY, lookups.cold_start.user_defaults)
    non_feature_columns = [name for name in df.columns if name not in FEATURES]
    return df.selectExpr(
        *non_feature_columns, *[name for name in FEATURES if name in df.columns]
    )


def join_business_features(lookups: Lookups) -> DataFrame:
    """Combine the business profile and photo features with a full outer join.

    Joining them here, where ids are unique, means the pairs need only one join on ``business_id``. Spark would
    not split a skewed partition across two consecutive joins on the same key.
    """
    joined = lookups.businesses.withColumn("_profiled", F.lit(True)).join(
        lookups.photos, "business_id", "full"
    )
    profile_columns = lookups.businesses.drop("business_id").columns
    return joined.selectExpr(
        "business_id",
        *with_defaults(
            profile_columns, "_profiled", lookups.cold_start.business_defaults
        ),
        *with_defaults(PHOTO_FEATURES, "num_img", PHOTO_DEFAULTS),
    )


def attach_profile_stars(
    pairs: DataFrame, raw: RawRecords, cold_start: ColdStart = ColdStart()
) -> DataFrame:
    """Add only the user and business average stars, plus the ``user_known`` and ``business_known`` flags."""
    users = user_lookup(raw).select("user_id", "usr_avg_stars")
    businesses = business_lookup(raw).select("business_id", "bus_avg_stars")
    df = join_lookup(
        pairs, users, USER_KEY, cold_start.user_defaults, found="user_known"
    )
    return join_lookup(
        df,
        businesses,
        BUSINESS_KEY,
        cold_start.business_defaults,
        found="business_known",
    )


def flag_known(pairs: DataFrame, raw: RawRecords) -> DataFrame:
    """Add ``user_known`` and ``business_known`` flags indicating whether each id exists in the raw records."""
    df = join_lookup(
        pairs,
        raw["user_records"].select("user_id").distinct(),
        USER_KEY,
        found="user_known",
    )
    businesses = raw["business_records"].select("business_id").distinct()
    return join_lookup(df, businesses, BUSINESS_KEY, found="business_known")
