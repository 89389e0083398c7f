"""DuckDB SQL equivalents of the jobs in ``steps``."""

from starcast.functions.values_sql import try_parse_date, try_parse_number
from starcast.plans.features_sql import TRAIN_AND_SCORE_PAIRS, FEATURE_TABLE
from starcast.plans.records_sql import (
    BUSINESS_INPUTS,
    TYPED_BUSINESSES,
    TYPED_USERS,
    USER_INPUTS,
)
from starcast.schemas import (
    BUSINESS_FEATURES,
    COMPLIMENTS,
    MODEL_INPUTS,
    REVIEW_FEATURES,
    USER_FEATURES,
)

_USERS = f"(SELECT *, {USER_INPUTS} FROM ({TYPED_USERS}))"
_BUSINESSES = f"(SELECT *, {BUSINESS_INPUTS} FROM ({TYPED_BUSINESSES}))"

ATTRIBUTE_COUNT = (
    f"SELECT line_no, business_id, attribute_keys, num_attrs FROM {_BUSINESSES}"
)

CATEGORY_COUNT = (
    f"SELECT line_no, business_id, categories, num_categories FROM {_BUSINESSES}"
)

STARS_OR_ZERO = f"""
SELECT *, coalesce({try_parse_number("stars_text")}, 0) AS stars
FROM (SELECT 'user' AS entity, line_no, user_id AS entity_id, average_stars AS stars_text FROM user_records
      UNION ALL SELECT 'business', line_no, business_id, stars FROM business_records)"""

ELITE_YEAR_COUNT = f"SELECT line_no, user_id, elite, num_elite FROM {_USERS}"

FRIEND_COUNT = f"SELECT line_no, user_id, friends, num_friends FROM {_USERS}"

COMPLIMENT_MEAN = (
    f"SELECT line_no, user_id, {', '.join(COMPLIMENTS)}, usr_avg_comp FROM {_USERS}"
)

SIGNUP_DATE = f"SELECT line_no, user_id, member_since, {try_parse_date('member_since')} AS signup_date FROM user_records"

MEMBERSHIP_YEARS = f"SELECT line_no, user_id, member_since AS signup_date, membership_years FROM {_USERS}"

NORMALIZE_PAIRS = TRAIN_AND_SCORE_PAIRS

JOIN_REVIEW_FEATURES = f"SELECT line_no, user_id, business_id, {', '.join(REVIEW_FEATURES)} FROM ({FEATURE_TABLE})"

JOIN_USER_FEATURES = f"SELECT line_no, user_id, business_id, {', '.join(USER_FEATURES)} FROM ({FEATURE_TABLE})"

JOIN_BUSINESS_FEATURES = f"SELECT line_no, user_id, business_id, {', '.join(BUSINESS_FEATURES)} FROM ({FEATURE_TABLE})"

JOIN_TIP_FEATURES = (
    f"SELECT line_no, user_id, business_id, likes, upvotes FROM ({FEATURE_TABLE})"
)

JOIN_PHOTO_FEATURES = (
    f"SELECT line_no, user_id, business_id, num_cat, num_img FROM ({FEATURE_TABLE})"
)

SELECT_MODEL_INPUTS = (
    f"SELECT line_no, {', '.join(MODEL_INPUTS)}, rating FROM ({FEATURE_TABLE})"
)
