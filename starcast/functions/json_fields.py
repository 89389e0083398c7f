"""Strict JSON Lines parsing, where a type mismatch nulls only the affected field."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.values import finite_or_null, readable_number
from starcast.schemas import Schema, to_ddl

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_line"


def decode(line: Column, schema: Schema) -> Column:
    """Parse the top-level fields declared in ``schema`` from a JSON object.

    Declare string fields as ``variant`` and extract them with ``json_text``. A field declared as ``string``
    would also accept numbers and objects.
    """
    return F.from_json(line, to_ddl(schema), _STRICT_SYNTAX)


def is_json_object_with_fields(line: Column, text_fields: Sequence[str] = ()) -> Column:
    """Check that the line is exactly one valid JSON object whose ``text_fields`` are non-empty strings."""

    def is_valid_record(record: Column) -> Column:
        is_valid = record.isNotNull()
        for name in text_fields:
            is_valid &= json_text(record[name]) != ""
        return F.coalesce(is_valid, F.lit(False))

    return _parse_single_object(
        line, dict.fromkeys(text_fields, "variant"), _STRICT_SYNTAX, is_valid_record
    )


def parse_json_or_fail(line: Column, schema: Schema, source: str) -> Column:
    """Parse a line, failing the job unless it is exactly one JSON object whose field types match ``schema``."""
    error = F.raise_error(
        F.concat(
            F.lit(f"MALFORMED_RECORD: a line of {source} is not one JSON object: "),
            line,
        )
    )
    options = {"allowSingleQuotes": "false", "mode": "FAILFAST"}
    return _parse_single_object(
        line, schema, options, lambda record: F.coalesce(record, error)
    )


def json_text(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a finite number or numeric string, otherwise null."""
    value_type = F.schema_of_variant(value)
    return F.when(
        value_type == "STRING", readable_number(value.try_cast("string"))
    ).when(value_type != "BOOLEAN", finite_or_null(value.try_cast("double")))


def _parse_single_object(
    line: Column, schema: Schema, options: dict, record_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``record_fn`` to the parsed record, which is null unless the line is exactly one JSON object.

    ``from_json`` stops after the first value and would accept ``{} junk``. To detect trailing content, wrap the line
    in an array with a sentinel holding the line's hash. The sentinel is the second element only if nothing trails.
    """
    line_hash = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{_END_SENTINEL}":'),
        line_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{to_ddl(schema | {_END_SENTINEL: 'bigint'})}>>", options
    )

    def apply_to_record(values: Column) -> Column:
        return record_fn(
            F.when(
                (F.array_size(values) == 2)
                & (F.get(values, 1)[_END_SENTINEL] == line_hash),
                F.get(values, 0),
            )
        )

    # Transforming a one-element array binds the parsed value to a lambda variable, so the line is parsed only once.
    return F.transform(F.array(parsed), apply_to_record)[0]
