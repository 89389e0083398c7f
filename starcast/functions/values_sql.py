"""DuckDB equivalents of the parsing rules in ``values``, shared by the jobs' reference SQL queries."""


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def try_parse_number(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    is_decimal = f"regexp_full_match({trimmed}, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'try_cast({trimmed} AS DOUBLE)')} END"


def try_parse_date(text: str) -> str:
    is_date = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {text} >= '0001'"
    return f"CASE WHEN {is_date} THEN try_cast({text} AS DATE) END"
