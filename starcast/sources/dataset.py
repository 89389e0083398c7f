"""Readers for a raw dataset folder (five JSON Lines files and a training CSV) and a scoring file."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas
from starcast.functions.json_fields import parse_json_or_fail
from starcast.operators.numbering import file_position, number_in_file_order
from starcast.sources.csv_input import read_pairs

# File names within a dataset folder.
USER_FILE = "user.json"
BUSINESS_FILE = "business.json"
REVIEW_FILE = "review_train.json"
TIP_FILE = "tip.json"
PHOTO_FILE = "photo.json"
TRAIN_FILE = "train.csv"
SCORE_FILE = "score.csv"

JSON_TABLES = {
    "user_records": (USER_FILE, schemas.USER),
    "business_records": (BUSINESS_FILE, schemas.BUSINESS),
    "reviews": (REVIEW_FILE, schemas.REVIEW),
    "tips": (TIP_FILE, schemas.TIP),
    "photos": (PHOTO_FILE, schemas.PHOTO),
}
# Fields not used by any feature. Only ``as_table`` parses them.
_DESCRIPTIVE_FIELDS = {
    "name",
    "neighborhood",
    "address",
    "city",
    "postal_code",
    "hours",
    "date",
    "text",
    "caption",
}


@dataclass(frozen=True)
class DatasetLayout:
    """File and field names that vary between exports from different sites."""

    train_file: str = TRAIN_FILE
    signup_field: str = "member_since"


@dataclass(frozen=True)
class DatasetFolder:
    """Exposes raw files under the same table names as ``Tables``, so jobs can use either source.

    A missing file or a malformed JSON line fails the job. To load valid records and quarantine the
    rest, use ``starcast.sources.deliveries``.
    """

    spark: SparkSession
    folder: str
    scoring_file: str
    layout: DatasetLayout = DatasetLayout()

    record_order = "position"

    def __getitem__(self, name: str) -> DataFrame:
        if name == "train_pairs":
            return read_pairs(self.spark, f"{self.folder}/{self.layout.train_file}")
        if name == "score_pairs":
            return read_pairs(self.spark, self.scoring_file)
        return self._records(name, skipped=_DESCRIPTIVE_FIELDS).withColumn(
            self.record_order, file_position()
        )

    def as_table(self, name: str) -> DataFrame:
        """Read a file with exactly its Parquet table's columns. Profiles incur the extra cost of row numbering."""
        if name not in JSON_TABLES:
            return self[name]
        records_df = self._records(name)
        return (
            number_in_file_order(records_df, "line_no")
            if "line_no" in schemas.TABLES[name]
            else records_df
        )

    def _records(self, name: str, skipped: Collection[str] = ()) -> DataFrame:
        file_name, full_schema = JSON_TABLES[name]
        schema = {
            column: sql_type
            for column, sql_type in full_schema.items()
            if column not in skipped
        }
        column_to_field = {"member_since": self.layout.signup_field}
        source_schema = {
            column_to_field.get(column, column): sql_type
            for column, sql_type in schema.items()
        }
        return read_json_lines(
            self.spark, f"{self.folder}/{file_name}", source_schema
        ).toDF(*schema)


def read_json_lines(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read one JSON object per line. Anything else fails the job, including blank lines, arrays and trailing content."""
    record = parse_json_or_fail(F.col("value"), schema, path)
    # The generator is a pushdown barrier: each line is validated exactly once, regardless of downstream
    # projections and filters.
    return (
        spark.read.text(path)
        .select(F.inline(F.array(record)))
        .select(*[f"`{name}`" for name in schema])
    )
