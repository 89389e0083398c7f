"""Helpers for building test tables. All records, including the malformed lines, are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.schemas import COMPLIMENTS, TABLES

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}

EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    " a",
    "007",
    "7",
    "NA",
    "null",
    "#1",
    "x,y",
    'say "hi"',
    "back\\slash",
]
EDGE_CASE_IDS += ["two\nlines", "cr\rlf\r\n", "é", "é", "～", "\U0001f600", "\ttab"]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "4d",
    "0x10",
    "4\n",
    "\t4",
    "1_0",
]
NUMBER_TEXTS += [" 4.0 ", "+3", "4.", ".5", "45e-1", "-2", "0"]
DATE_TEXTS = [
    None,
    "",
    "2016",
    "2016-03",
    "2016-02-30",
    "2016-03-07 08:15:00",
    " 2016-03-07",
    "16-03-07",
]
DATE_TEXTS += [
    "2016-3-7",
    "2016-02-29",
    "2020-01-15",
    "1500-01-01",
    "0000-01-01",
    "2016-03-07\n",
]
LIST_TEXTS = [
    None,
    "",
    " ",
    "None",
    "none",
    "None ",
    "a",
    "a,",
    ",",
    "a, b, a",
    "é,\U0001f600",
]


def write_part(
    folder: Path | str, table_name: str, rows: list[dict] | pa.Table, part: int = 0
) -> None:
    """Write one Parquet part file to a table. Columns missing from the rows are set to null."""
    if isinstance(rows, list):
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLES[table_name].items()
            }
        )
        rows = pa.Table.from_pylist(rows, schema)
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{part}.parquet")


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all nine tables, empty unless rows are given. Rows without a ``line_no`` are numbered in input order."""
    for name in TABLES:
        write_part(
            folder,
            name,
            [
                {"line_no": i, **row}
                for i, row in enumerate(rows_by_table.get(name, []), 1)
            ],
        )
    return str(folder)


def pairs(*rows: tuple) -> list[dict]:
    return [dict(zip(("user_id", "business_id", "rating"), row)) for row in rows]


def lines(folder: str, file_name: str, *raw_lines: str) -> list[dict]:
    return [
        {"folder": folder, "file_name": file_name, "raw_line": line}
        for line in raw_lines
    ]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each table that meet only the minimum data contract.

    Includes edge-case IDs and strings, nulls, duplicates, and shuffled, non-contiguous 64-bit line numbers.
    """
    rng = random.Random(seed)
    pick = rng.choice
    user_ids = EDGE_CASE_IDS + [f"u{i}" for i in range(25)]
    business_ids = EDGE_CASE_IDS + [f"b{i}" for i in range(12)]

    def make_count():
        return pick([None, 0, -1, 1, 2, 7, 40, 3_000_000_000])

    def make_rating():
        return pick(NUMBER_TEXTS) if rng.random() < 0.25 else str(rng.randint(1, 5))

    def make_date():
        return (
            pick(DATE_TEXTS)
            if rng.random() < 0.4
            else f"201{rng.randint(0, 2)}-0{rng.randint(1, 3)}-11"
        )

    def make_pair():
        return {
            "user_id": pick(user_ids),
            "business_id": "b0" if rng.random() < 0.3 else pick(business_ids),
        }

    def make_user(ids):
        counts = {
            name: make_count()
            for name in (
                "review_count",
                "useful",
                "funny",
                "cool",
                "fans",
                *COMPLIMENTS,
            )
        }
        texts = {
            "name": pick(LIST_TEXTS),
            "elite": pick(LIST_TEXTS),
            "friends": pick(LIST_TEXTS),
        }
        return {
            "user_id": pick(ids),
            "average_stars": make_rating(),
            "member_since": make_date(),
            **counts,
            **texts,
        }

    def make_business(ids):
        return {
            "business_id": pick(ids),
            "name": pick(LIST_TEXTS),
            "city": pick([None, "", "Reno", "reno", "Reno ", "Zür", "Zür"]),
            "state": pick([None, "", "NV", "nv", "AZ"]),
            "stars": make_rating(),
            "review_count": make_count(),
            "is_open": pick([None, 0, 1]),
            "attributes": pick(
                [None, {}, {"a": None}, {"b": '{"x": 1, "y": 2}', "B": "1", "": "2"}]
            ),
            "categories": pick(LIST_TEXTS),
        }

    def make_review(i):
        votes = {name: make_count() for name in ("useful", "funny", "cool")}
        stars = pick([None, NAN, INF, 1.0, 2.5, 4.0, 5.0])
        return {
            "review_id": f"r{i}",
            **make_pair(),
            "stars": stars,
            **votes,
            "date": make_date(),
            "text": pick(user_ids),
        }

    def make_tip():
        return {
            **make_pair(),
            "likes": pick([None, None, 0, 3]),
            "date": make_date(),
            "text": pick(user_ids),
        }

    def make_photo(i):
        label = pick([None, "", "food", "Food", "food ", "menu", "other"])
        return {
            "photo_id": f"p{i}",
            "business_id": pick(business_ids[3:]),
            "label": label,
            "caption": "",
        }

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def number_and_shuffle(rows):
        rows = [{**row, "line_no": 2**33 + 3 * i} for i, row in enumerate(rows)]
        return rng.sample(rows, len(rows))

    def make_json_line(record):
        if record.get("stars") in (NAN, INF):
            record["stars"] = 3
        if rng.random() < 0.4:
            record[pick(list(record))] = pick(
                [None, "", "many", "12", 4, 4.0, True, [1], {"user_id": "inner"}]
            )
        fields = rng.sample(list(record.items()), len(record) - rng.randint(0, 1))
        text = json.dumps(dict(fields), ensure_ascii=pick([True, False]))
        malformed = [
            "",
            "  ",
            text[:-1],
            text[:9],
            f"[{text}]",
            text + text,
            text + " junk",
            "null",
            "7",
            "export paused",
        ]
        return pick(malformed) if rng.random() < 0.2 else pick([text, f"  {text} "])

    def make_csv_line():
        fields = [pick(user_ids), pick(business_ids), make_rating() or "", "app"]
        return ",".join(fields[: pick([0, 1, 2, 3, 3, 3, 4])])

    delivery_rows = []
    for folder in ("drop_1", "Drop_1", "drop 3=/x", ""):
        delivery_rows += lines(
            folder,
            "user.json",
            *[make_json_line(make_user(user_ids)) for _ in range(12)],
        )
        delivery_rows += lines(
            folder,
            "business.json",
            *[make_json_line(make_business(business_ids)) for _ in range(5)],
        )
        delivery_rows += lines(
            folder,
            "review_train.json",
            *[make_json_line(make_review(0)) for _ in range(20)],
        )
        delivery_rows += lines(
            folder, "tip.json", *[make_json_line(make_tip()) for _ in range(15)]
        )
        delivery_rows += lines(
            folder, "photo.json", *[make_json_line(make_photo(0)) for _ in range(4)]
        )
        delivery_rows += lines(
            folder,
            pick(["train.csv", "score.csv"]),
            *[make_csv_line() for _ in range(40)],
        )
    delivery_rows += lines("only_notes", "User.json", "{}") + lines(
        "drop_1", "score.csv", "u1,b1"
    )

    score_rows = number_and_shuffle(
        [{**make_pair(), "rating": make_rating()} for _ in range(400)]
    )
    scores = [None, NAN, INF, -INF, 3.0, 4.25, -7.5]
    predictions = [
        {
            **row,
            **(make_pair() if rng.random() < 0.1 else {}),
            "prediction": pick(scores),
        }
        for row in score_rows[20:]
    ]
    return {
        "user_records": number_and_shuffle(
            [make_user(user_ids[:-8]) for _ in range(90)]
        ),
        "business_records": number_and_shuffle(
            [make_business(business_ids[:-5]) for _ in range(60)]
        ),
        "reviews": add_duplicates([make_review(i) for i in range(400)]),
        "tips": add_duplicates([make_tip() for _ in range(200)]),
        "photos": add_duplicates([make_photo(i) for i in range(70)]),
        "train_pairs": number_and_shuffle(
            [{**make_pair(), "rating": make_rating()} for _ in range(1200)]
        ),
        "score_pairs": score_rows[:-20],
        "outside_scores": predictions,
        "delivery_lines": number_and_shuffle(delivery_rows),
    }
