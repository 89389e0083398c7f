"""Validate delivered text lines and parse them into typed records.

Input lines follow the ``schemas.DELIVERY_LINE`` schema and may come from any number of folders.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas
from starcast.functions.json_fields import (
    decode,
    is_json_object_with_fields,
    json_number,
    json_text,
)
from starcast.functions.profile_fields import attribute_keys
from starcast.functions.values import is_blank, readable_date, readable_number
from starcast.operators.numbering import number_in_file_order
from starcast.schemas import (
    BUSINESS_KEY,
    DELIVERY_LINE,
    LINE,
    PAIR,
    PAIR_KEY,
    USER_KEY,
    Schema,
)
from starcast.scratch import materialize
from starcast.sources.dataset import (
    BUSINESS_FILE,
    JSON_TABLES,
    PHOTO_FILE,
    REVIEW_FILE,
    SCORE_FILE,
    TIP_FILE,
    TRAIN_FILE,
    USER_FILE,
)
from starcast.sources.tables import Tables

LINEAGE_COLUMNS = LINE | {"folder": "string"}
REJECTED_LINE = DELIVERY_LINE | {"reason": "string"}
FILE_KEY = ("folder", "file_name")


class DeliveryModifiedError(ValueError):
    """Raised when previously ingested lines have changed. Delivered files must be append-only."""


@dataclass(frozen=True)
class _FieldSpec:
    """Describes how a source JSON field is parsed and converted into a typed column."""

    sql_type: str
    source: str
    decoded_as: str
    convert: Callable[[Column], Column] = lambda value: value


def _build_field_specs(schema: Schema) -> dict[str, _FieldSpec]:
    return {
        name: (
            _FieldSpec(sql_type, name, "variant", json_text)
            if sql_type == "string"
            else _FieldSpec(sql_type, name, sql_type)
        )
        for name, sql_type in schema.items()
        if not sql_type.startswith("map")
    }


_USER_FIELDS = _build_field_specs(schemas.USER) | {
    "average_stars": _FieldSpec("double", "average_stars", "variant", json_number),
    "member_since": _FieldSpec("date", "member_since", "string", readable_date),
}
_BUSINESS_FIELDS = _build_field_specs(schemas.BUSINESS) | {
    "stars": _FieldSpec("double", "stars", "variant", json_number),
    "attribute_keys": _FieldSpec(
        "array<string>", "attributes", "map<string,string>", attribute_keys
    ),
}
_JSON_FIELDS = {
    USER_FILE: _USER_FIELDS,
    BUSINESS_FILE: _BUSINESS_FIELDS,
    REVIEW_FILE: _build_field_specs(schemas.REVIEW),
    TIP_FILE: _build_field_specs(schemas.TIP),
    PHOTO_FILE: _build_field_specs(schemas.PHOTO),
}

JSON_FILES = tuple(_JSON_FIELDS)
CSV_FILES = (TRAIN_FILE, SCORE_FILE)
ALL_FILES = JSON_FILES + CSV_FILES


@dataclass(frozen=True)
class TablesWithDeliveries:
    """Raw tables with valid delivered records and training pairs appended. Scoring pairs are left unchanged."""

    tables: Tables

    record_order = "arrival"

    def __getitem__(self, name: str) -> DataFrame:
        if name == "score_pairs":
            return self.tables[name]
        file_name = TRAIN_FILE if name == "train_pairs" else JSON_TABLES[name][0]
        schema = schemas.TABLES[name]
        delivered_df = scan(self.tables["delivery_lines"], file_name)
        if file_name == BUSINESS_FILE:
            delivered_df = delivered_df.withColumn(
                "attributes", F.map_from_arrays("attribute_keys", "attribute_keys")
            )
        cast_columns = [
            F.col(column).cast(sql_type)
            for column, sql_type in schema.items()
            if column in delivered_df.columns
        ]
        dfs = [self.tables[name], delivered_df.select(*cast_columns)]
        if "line_no" in schema:
            sort_keys = [
                F.struct(F.lit(source_index).alias("wave"), "line_no")
                for source_index in range(len(dfs))
            ]
            dfs = [
                df.withColumn(self.record_order, sort_key)
                for df, sort_key in zip(dfs, sort_keys)
            ]
        return dfs[0].unionByName(dfs[1], allowMissingColumns=True)


def read_delivered_folders(
    spark: SparkSession, paths: Sequence[str], after_line_no: int = 0
) -> DataFrame:
    """Read lines from dataset folders, numbered in order of folder path, file name and position in the file.

    Records with higher line numbers take precedence, so set ``after_line_no`` to the maximum from earlier deliveries.
    """
    text_df = spark.read.option("pathGlobFilter", "{" + ",".join(ALL_FILES) + "}").text(
        list(paths)
    )
    folder_expr = (
        "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
    )
    lines = text_df.selectExpr(
        f"{folder_expr} AS folder", "_metadata.file_name", "value AS raw_line"
    )
    return number_in_file_order(lines, "line_no").withColumn(
        "line_no", F.col("line_no") + after_line_no
    )


def fail_on_modified_files(modified_files_df: DataFrame) -> None:
    """Raise if ``modified_files_df`` is not empty, since previously ingested lines cannot be rolled back."""
    for row in modified_files_df.take(1):
        name = f"{row.folder}/{row.file_name}"
        raise DeliveryModifiedError(
            f"Earlier lines of {name} have changed. Deliver corrections in a new folder."
        )


def validate_lines(
    lines: DataFrame, file_names: Sequence[str] = ALL_FILES
) -> DataFrame:
    """Return the non-header lines of the given files with a rejection ``reason``, which is null for valid lines.

    In order of precedence, the reasons are ``blank``, ``malformed``, ``missing_id`` and ``bad_rating``.
    """
    lines = lines.filter(F.col("file_name").isin(*file_names))
    line = F.col("raw_line")
    is_csv = F.col("file_name").isin(*CSV_FILES)
    if any(name in CSV_FILES for name in file_names):
        headers_df = (
            lines.filter(is_csv)
            .groupBy("folder", "file_name")
            .agg(F.min("line_no").alias("line_no"))
        )
        lines = lines.join(
            materialize(headers_df.select("line_no")), "line_no", "left_anti"
        )
    reason = (
        F.when(is_blank(line), "blank")
        .when(is_csv, _csv_reject_reason(line))
        .otherwise(_json_reject_reason(line))
    )
    return lines.select(*DELIVERY_LINE, _with_pushdown_barrier(reason).alias("reason"))


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull())


def parse_valid_records(validated_df: DataFrame, file_name: str) -> DataFrame:
    """Parse the valid lines for ``file_name`` into records matching ``record_schema``."""
    if file_name in CSV_FILES:
        return pairs(validated_df.filter(F.col("file_name") == file_name)).drop(
            "file_name"
        )
    field_specs = _JSON_FIELDS[file_name]
    accepted_df = validated_df.filter(
        (F.col("file_name") == file_name) & F.col("reason").isNull()
    )
    json_schema = {spec.source: spec.decoded_as for spec in field_specs.values()}
    parsed_df = accepted_df.select(
        *LINEAGE_COLUMNS,
        _with_pushdown_barrier(decode(F.col("raw_line"), json_schema)).alias("_json"),
    )
    typed_columns = [
        spec.convert(F.col(f"_json.{spec.source}")).alias(name)
        for name, spec in field_specs.items()
    ]
    return parsed_df.select(*LINEAGE_COLUMNS, *typed_columns)


def pairs(validated_df: DataFrame) -> DataFrame:
    """Parse valid training and scoring CSV lines. The rating is null unless the line has exactly three fields."""
    accepted_df = validated_df.filter(
        F.col("file_name").isin(*CSV_FILES) & F.col("reason").isNull()
    )
    fields = F.split("raw_line", ",")
    id_columns = [F.get(fields, index).alias(name) for index, name in enumerate(PAIR)]
    return accepted_df.select(
        *LINEAGE_COLUMNS,
        "file_name",
        *id_columns,
        readable_number(_extract_rating_text(fields)).alias("rating"),
    )


def scan(lines: DataFrame, file_name: str) -> DataFrame:
    """Validate and parse the lines for ``file_name``, dropping rejected lines."""
    return parse_valid_records(validate_lines(lines, [file_name]), file_name)


def record_schema(file_name: str) -> Schema:
    if file_name in CSV_FILES:
        return LINEAGE_COLUMNS | PAIR | {"rating": "double"}
    return LINEAGE_COLUMNS | {
        name: spec.sql_type for name, spec in _JSON_FIELDS[file_name].items()
    }


def _json_reject_reason(line: Column) -> Column:
    has_ids = (
        F.when(
            F.col("file_name") == USER_FILE, is_json_object_with_fields(line, USER_KEY)
        )
        .when(
            F.col("file_name").isin(BUSINESS_FILE, PHOTO_FILE),
            is_json_object_with_fields(line, BUSINESS_KEY),
        )
        .otherwise(is_json_object_with_fields(line, PAIR_KEY))
    )
    return (
        F.when(has_ids, None)
        .when(is_json_object_with_fields(line), "missing_id")
        .otherwise("malformed")
    )


def _csv_reject_reason(line: Column) -> Column:
    rating_text = _extract_rating_text(F.split(line, ","))
    id_fields = F.substring_index(line, ",", 2)
    return (
        F.when(~line.contains(","), "malformed")
        .when(id_fields.startswith(",") | id_fields.endswith(","), "missing_id")
        .when(
            readable_number(rating_text).isNull() & ~is_blank(rating_text), "bad_rating"
        )
    )


def _extract_rating_text(fields: Column) -> Column:
    return F.when(F.array_size(fields) == 3, F.get(fields, 2))


def _with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst cannot duplicate it through predicate pushdown."""
    return F.explode(F.array(expr))
