"""Tests for validating, parsing and loading delivered lines. All lines, including corrupted ones, are synthetic."""

import json
import random

import pytest

from starcast.plans.deliveries import (
    REJECTS,
    TYPED_TABLES,
    reconcile_line_counts,
    load_folders,
)
from starcast.sources import deliveries
from starcast.sources.store import Store
from starcast.sources.tables import Tables
from tests.compare import assert_same_rows, to_tuples
from tests.made_up import lines, write_tables


@pytest.fixture
def delivered(spark, tmp_path_factory):
    def create_lines_df(rows):
        return Tables(
            spark, write_tables(tmp_path_factory.mktemp("lines"), delivery_lines=rows)
        )["delivery_lines"]

    return create_lines_df


def get_reject_reasons(lines_df):
    return [
        row.reason
        for row in deliveries.validate_lines(lines_df).orderBy("line_no").collect()
    ]


def test_json_line_must_be_a_single_strict_json_object(delivered):
    cases = {
        '{"user_id":"u"}': None,
        ' {"user\\u005fid" : "u", "fans": {"a":1,"a":2}}\t': None,
        '{"user_id":" "}': None,
        '{"user_id":7,"user_id":"u"}': None,
        "   ": "blank",
        "\t": "malformed",
        '{"user_id":"u"} junk': "malformed",
        '{"user_id":"u"},{"user_id":"v"}': "malformed",
        '{"user_id":"u"},{}] junk': "malformed",
        '[{"user_id":"u"}]': "malformed",
        "{'user_id':'u'}": "malformed",
        '{"user_id":"u",}': "malformed",
        '{"user_id":"u","fans":NaN}': "malformed",
        '{"user_id":"u","fans":01}': "malformed",
        '{"user_id":"u","name":"a\tb"}': "malformed",
        '{"user_id":"u\t,"name":"a"}': "malformed",
        "null": "malformed",
        '""': "malformed",
        "{}": "missing_id",
        '{"user_id":""}': "missing_id",
        '{"user_id":7}': "missing_id",
        '{"user_id":{"a":1,"a":2}}': "missing_id",
        '{"User_id":"u"}': "missing_id",
        '{"inner":{"user_id":"u"}}': "missing_id",
    }
    assert (
        dict(zip(cases, get_reject_reasons(delivered(lines("f", "user.json", *cases)))))
        == cases
    )


def test_validation_matches_python_json_parser_on_corrupted_lines(delivered):
    def get_expected_reason(text):
        try:
            record = json.loads(text)
        except ValueError:
            return "malformed"
        if not isinstance(record, dict):
            return "malformed"
        return (
            None
            if isinstance(record.get("user_id"), str) and record["user_id"]
            else "missing_id"
        )

    rng = random.Random(1)
    texts = []
    for _ in range(20_000):
        text = '{"name":"a\\"b","user_id":"u1","fans":-12,"x":{"y":[1.5e3,true,null]}}'
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0e.-'])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.append(text)
    reasons = get_reject_reasons(delivered(lines("f", "user.json", *texts)))
    assert [
        (text, reason)
        for text, reason in zip(texts, reasons)
        if reason != get_expected_reason(text)
    ] == []


def test_type_mismatch_nulls_only_the_affected_field(delivered):
    texts = [
        '{"name":5,"attributes":[1,{"a":2}],"is_open":"1","stars":true,"business_id":"b1","review_count":2}',
        '{"attributes":"{\\"a\\":1}","review_count":2.0,"stars":" 4.5 ","business_id":"b2","name":"\\u00e9\\n"}',
        '{"attributes":{"b":null,"a":{"c":1},"b":2,"B":[]},"review_count":1e2,"stars":4,"business_id":"b3"}',
        '{"attributes":{},"review_count":99999999999999999999,"stars":"NaN","business_id":"b4","is_open":-0}',
    ]
    businesses_df = deliveries.scan(
        delivered(lines("f", "business.json", *texts)), "business.json"
    )
    assert_same_rows(
        businesses_df.select(
            "business_id", "name", "stars", "review_count", "is_open", "attribute_keys"
        ),
        [
            ("b1", None, None, 2, None, None),
            ("b2", "é\n", 4.5, None, None, None),
            ("b3", None, 4.0, None, None, ["B", "a", "b"]),
            ("b4", None, None, None, 0, []),
        ],
    )


def test_only_first_line_of_each_csv_is_treated_as_header(delivered):
    rows = lines(
        "f", "train.csv", "", "a,b,stars", "u,b, ", "u", "u,,4", "u,b,x,y"
    ) + lines("g", "train.csv", "u,b,4")
    assert get_reject_reasons(delivered(rows)) == [
        "bad_rating",
        None,
        "malformed",
        "missing_id",
        None,
    ]


def test_reloading_a_folder_overwrites_only_that_folder(spark, tmp_path, delivered):
    store = Store(spark, str(tmp_path))
    initial_lines = lines("f", "user.json", '{"user_id":"old"}', "junk") + lines(
        "f", "score.csv", "h", "u,b"
    )
    load_folders(
        store,
        delivered(initial_lines + lines("g", "user.json", '{"user_id":"other"}', "")),
    )
    for _ in range(2):
        load_folders(store, delivered(lines("f", "user.json", '{"user_id":"new"}')))
    version = store.current()
    users_df = version.read(TYPED_TABLES["user.json"])
    assert_same_rows(
        users_df.select("folder", "user_id"), [("f", "new"), ("g", "other")]
    )
    assert version.read(TYPED_TABLES["score.csv"]).isEmpty()
    assert to_tuples(version.read(REJECTS).select("folder", "reason")) == [
        ("g", "blank")
    ]
    line_counts_df = reconcile_line_counts(version).filter(
        "n_lines + n_loaded + n_rejected > 0"
    )
    assert_same_rows(
        line_counts_df, [("f", "user.json", 1, 0, 0, 1), ("g", "user.json", 2, 0, 1, 1)]
    )


def test_reads_delivery_folders_as_numbered_lines(spark, tmp_path):
    file_contents = {
        "drop 1+/user.json": "a\n\nb",
        "drop 1+/notes.txt": "x",
        "drop_2/tip.json": "c\n",
        "drop_2/user.json": "d",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    df = deliveries.read_delivered_folders(
        spark, [str(folder) for folder in tmp_path.iterdir()], after_line_no=10
    )
    drop_1 = [
        (11, "drop 1+", "user.json", "a"),
        (12, "drop 1+", "user.json", ""),
        (13, "drop 1+", "user.json", "b"),
    ]
    assert_same_rows(
        df, [*drop_1, (14, "drop_2", "tip.json", "c"), (15, "drop_2", "user.json", "d")]
    )
