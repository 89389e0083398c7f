"""Schemas for all tables that Starcast reads or writes, as ordered mappings from column name to SQL type."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


USER_KEY = ("user_id",)
BUSINESS_KEY = ("business_id",)
PAIR_KEY = ("user_id", "business_id")
LINE_KEY = ("line_no",)

LINE = {"line_no": "bigint"}
PAIR = {"user_id": "string", "business_id": "string"}

# One count column per type of compliment that a user can receive.
COMPLIMENTS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# Expected photo label values.
PHOTO_LABELS = ("drink", "food", "inside", "menu", "outside")

# Raw record schemas. Profile stars, ratings and dates are strings because the source values may not be parseable.
USER = {
    "user_id": "string",
    "name": "string",
    "review_count": "bigint",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    "fans": "bigint",
    "average_stars": "string",
    "elite": "string",
    "friends": "string",
    "member_since": "string",
} | dict.fromkeys(COMPLIMENTS, "bigint")
BUSINESS = {
    "business_id": "string",
    "name": "string",
    "neighborhood": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "stars": "string",
    "review_count": "bigint",
    "is_open": "bigint",
    "attributes": "map<string,string>",
    "categories": "string",
    "hours": "map<string,string>",
}
REVIEW = {
    "review_id": "string",
    **PAIR,
    "stars": "double",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    "date": "string",
    "text": "string",
}
TIP = PAIR | {"likes": "bigint", "date": "string", "text": "string"}
PHOTO = {
    "photo_id": "string",
    "business_id": "string",
    "label": "string",
    "caption": "string",
}
RAW_PAIR = PAIR | {"rating": "string"}
PREDICTION = PAIR | {"prediction": "double"}
DELIVERY_LINE = LINE | {"folder": "string", "file_name": "string", "raw_line": "string"}

TABLES = {
    "user_records": LINE | USER,
    "business_records": LINE | BUSINESS,
    "reviews": REVIEW,
    "tips": TIP,
    "photos": PHOTO,
    "train_pairs": LINE | RAW_PAIR,
    "score_pairs": LINE | RAW_PAIR,
    "outside_scores": LINE | PREDICTION,
    "delivery_lines": DELIVERY_LINE,
}

# Feature table columns, grouped by source. ``upvotes`` counts tips and ``num_cat`` counts distinct photo labels.
REVIEW_FEATURES = {
    "review_avg_stars": "double",
    "useful": "double",
    "funny": "double",
    "cool": "double",
}
USER_FEATURES = {
    "usr_review_count": "bigint",
    "usr_useful": "bigint",
    "usr_funny": "bigint",
    "usr_cool": "bigint",
    "usr_fans": "bigint",
    "usr_avg_stars": "double",
    "num_elite": "bigint",
    "num_friends": "bigint",
    "usr_avg_comp": "double",
    "membership_years": "double",
}
BUSINESS_FEATURES = {
    "bus_avg_stars": "double",
    "bus_review_count": "bigint",
    "bus_is_open": "bigint",
    "num_attrs": "bigint",
    "num_categories": "bigint",
}
TIP_FEATURES = {"likes": "bigint", "upvotes": "bigint"}
PHOTO_FEATURES = {"num_cat": "bigint", "num_img": "bigint"}

# A pair's review contains the target rating, so review features are stored but excluded from the model inputs
# to avoid target leakage.
INPUT_FEATURES = USER_FEATURES | BUSINESS_FEATURES | TIP_FEATURES | PHOTO_FEATURES
MODEL_INPUTS = tuple(INPUT_FEATURES)
FEATURES = PAIR | REVIEW_FEATURES | INPUT_FEATURES | {"rating": "double"}
# Optional model input, appended after the other columns in a feature file.
STATE_FEATURE = {"state_id": "bigint"}
