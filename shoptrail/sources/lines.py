"""Parsing and validation of raw lines, each of which should be exactly one standard JSON object.

Spark's JSON parser stops after the first value and ignores what follows, so it would accept two
concatenated objects. Each line is therefore parsed inside an envelope: as the first element of an
array whose second element is an end sentinel. The sentinel stays second only if the line is a single value.

The parser would also normalize numbers (``1.50`` to ``1.5``), and a field read as a string could not distinguish the
number ``1e3`` from the string. Each number is therefore quoted and wrapped in markers before parsing. The sentinel
and markers contain a random token, so clients cannot spoof them.
"""

import re
import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.rules import FAILED_RULES_SQL, CORRUPT
from shoptrail.schema import (
    DECLARED_FIELDS,
    EVENT_COLUMNS,
    NUMBER_COLUMNS,
    SEARCH_COLUMNS,
    TEXT_COLUMNS,
)

# Possible values of ``line_status``.
BLANK_LINE = "blank"
CORRUPT_LINE = "corrupt"
INVALID_EVENT = "invalid"
VALID_EVENT = "valid"

_TEXT_FIELDS = (*TEXT_COLUMNS, "search_query")
_NUMBER_FIELDS = (*NUMBER_COLUMNS, "search_results_count")

_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_SINGLE_OBJECT_EXPR = f"IF(malformed IS NULL AND size(items) = 2 AND get(items, 1)._end_mark = '{_SENTINEL}', get(items, 0), NULL)"

# Captures the text up to the next number outside a string, then that number if a comma or closing bracket follows.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_IDENTIFIER_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)
_TIMESTAMP_RANGE_SQL = (
    "TIMESTAMP '0001-01-01T00:00:00Z' AND TIMESTAMP '9999-12-31T23:59:59.999999Z'"
)

_STATUS_EXPR = rf"""CASE WHEN is_event THEN IF(broken = '', '{VALID_EVENT}', '{INVALID_EVENT}')
                    WHEN line_text RLIKE r'\A[ \t]*\z' THEN '{BLANK_LINE}'
                    ELSE '{CORRUPT_LINE}' END"""
_ERRORS_EXPR = f"""CASE WHEN is_event AND broken != '' THEN split(broken, ' ')
                   WHEN line_status = '{CORRUPT_LINE}' THEN array('{CORRUPT}')
                   ELSE array() END"""

# Matches the start of a string value whose first character could also begin a value of another JSON type.
_AMBIGUOUS_STRING_PATTERN = r':\s*"(?=[-\dtf{\[\\])'


class Correction(NamedTuple):
    """An exact-match replacement of ``wrong`` with ``right`` in the text field ``field``."""

    field: str
    wrong: str
    right: str


def has_status(*statuses: str) -> Column:
    """Return a predicate for parsed lines whose ``line_status`` is in ``statuses``."""
    return col("line_status").isin(*statuses)


def is_event() -> Column:
    """Return a predicate for lines that parsed as a single JSON object, whether or not they pass validation."""
    return has_status(VALID_EVENT, INVALID_EVENT)


def is_valid() -> Column:
    """Return a predicate for events that pass all validation rules."""
    return has_status(VALID_EVENT)


def is_corrupt_or_invalid() -> Column:
    """Return a predicate for lines that are corrupt or fail validation. Blank lines do not match."""
    return has_status(CORRUPT_LINE, INVALID_EVENT)


def parse_lines(
    lines: DataFrame,
    extra_fields: Sequence[str] = (),
    correction: Correction | None = None,
) -> DataFrame:
    """Parse and validate ``line_text`` in a batch or streaming DataFrame. No rows are dropped.

    Adds the event columns and the two search columns, null if missing or unparseable; ``line_status``,
    which is blank, corrupt, invalid or valid; and ``errors``, which is ``[CORRUPT]`` or the codes of the
    failed rules. Undeclared fields are extracted, as string columns, only if listed in ``extra_fields``. PII
    fields are never extracted. ``correction`` is applied before validation.
    """
    if invalid_fields := [
        name
        for name in extra_fields
        if name in DECLARED_FIELDS or not re.fullmatch(_IDENTIFIER_PATTERN, name)
    ]:
        raise ValueError(
            f"{invalid_fields} cannot be extra fields, which must be undeclared and have plain names"
        )
    fields = (*EVENT_COLUMNS, *SEARCH_COLUMNS, *extra_fields)
    number_exprs = (
        f"{_parse_number(f'sent.{name}')} AS sent_{name}" for name in _NUMBER_FIELDS
    )
    return (
        _with_parsed_json(lines, extra_fields)
        .selectExpr(
            "*",
            _eval_once_expr(
                *number_exprs, f"{_parse_timestamp('sent.timestamp')} AS sent_time"
            ),
        )
        .selectExpr(
            *lines.columns,
            "sent IS NOT NULL AS is_event",
            *(
                f"{_strip_number_markers(f'sent.{name}')} AS {name}"
                for name in (*_TEXT_FIELDS, *extra_fields)
            ),
            f"IF(sent_time BETWEEN {_TIMESTAMP_RANGE_SQL}, sent_time, NULL) AS event_timestamp",
            "IF(abs(sent_product_price) < double('inf'), sent_product_price, NULL) AS product_price",
            "sent_quantity",
            "try_cast(sent_quantity AS int) AS quantity",
            "try_cast(sent_search_results_count AS int) AS search_results_count",
        )
        .transform(_apply_correction, correction)
        .selectExpr("*", _eval_once_expr(f"{FAILED_RULES_SQL} AS broken"))
        .selectExpr("*", f"{_STATUS_EXPR} AS line_status")
        .selectExpr(*lines.columns, *fields, "line_status", f"{_ERRORS_EXPR} AS errors")
    )


def filter_event_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that parse as events, without validating them. Cheaper than :func:`parse_lines`."""
    return _with_parsed_json(lines).filter("sent IS NOT NULL").drop("sent")


def explode_fields(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per top-level field of each well-formed line: ``keep_cols``, ``field_name`` and ``json_type``.

    A string map cannot distinguish ``3`` from ``"3"``, so ambiguous strings are first prefixed with ``s``. The
    JSON type is then inferred from the value's first character. For duplicate keys, the last value is used.
    """
    prefixed_json = (
        f"""regexp_replace(line_text, r'{_AMBIGUOUS_STRING_PATTERN}', ':"s')"""
    )
    fields_df = events.selectExpr(
        *keep_cols,
        _eval_once_expr(f"from_json({prefixed_json}, 'map<string, string>') AS fields"),
    )
    # Carry the key list through the explode only for the rare lines that have duplicate keys.
    keys_expr = "IF(size(array_distinct(map_keys(fields))) < size(fields), map_keys(fields), NULL) AS names"
    return (
        fields_df.selectExpr("*", _eval_once_expr(keys_expr))
        .selectExpr(*keep_cols, "names", "posexplode(fields)")
        .filter(
            "names IS NULL OR NOT array_contains(slice(names, pos + 2, size(names)), key)"
        )
        .selectExpr(*keep_cols, "key AS field_name", "left(value, 1) AS initial")
        .selectExpr(
            *keep_cols,
            "field_name",
            """CASE WHEN initial IS NULL THEN 'null'
                    WHEN initial = '-' OR initial BETWEEN '0' AND '9' THEN 'number'
                    WHEN initial IN ('t', 'f') THEN 'boolean'
                    WHEN initial = '{' THEN 'object'
                    WHEN initial = '[' THEN 'array'
                    ELSE 'string' END AS json_type""",
        )
    )


def _with_parsed_json(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Add ``sent``, a struct of the fields as strings with number markers, or null if the line is not an event."""
    field_names = dict.fromkeys(
        (*_TEXT_FIELDS, *_NUMBER_FIELDS, "timestamp", "_end_mark", *extra_fields)
    )
    fields_ddl = ", ".join(f"{name} string" for name in field_names)
    marked_json = f"""regexp_replace(line_text, r'{_NEXT_NUMBER_PATTERN}', '$1"{_SENTINEL}<$2>{_SENTINEL}"')"""
    envelope = f"""from_json('{{"items":[' || {marked_json} || ',{{"_end_mark":"{_SENTINEL}"}}]}}',
                             'items array<struct<{fields_ddl}>>, malformed string',
                             map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'malformed'))"""
    parsed_df = lines.selectExpr("*", f"inline(array({envelope}))")
    return parsed_df.selectExpr(*lines.columns, f"{_SINGLE_OBJECT_EXPR} AS sent")


def _apply_correction(events: DataFrame, correction: Correction | None) -> DataFrame:
    if not correction:
        return events
    if correction.field not in _TEXT_FIELDS:
        raise ValueError(
            f"{correction.field} is none of the text fields {_TEXT_FIELDS}"
        )
    return events.replace(correction.wrong, correction.right, correction.field)


def _eval_once_expr(*exprs: str) -> str:
    """Wrap aliased expressions in a generator so that each is evaluated once per row.

    The optimizer inlines an ordinary expression into every filter that references it, which would parse
    each line many times. A generator acts as a barrier to that predicate pushdown.
    """
    return f"inline(array(struct({', '.join(exprs)})))"


def _strip_number_markers(expr: str) -> str:
    """Build SQL that removes the number markers, restoring each number's original text."""
    return f"""IF(contains({expr}, '{_SENTINEL}'), regexp_replace({expr}, '"?{_SENTINEL}<|>{_SENTINEL}"?', ''), {expr})"""


def _parse_number(expr: str) -> str:
    """Build SQL that parses a JSON number or a quoted plain decimal as a double, and anything else as null."""
    is_numeric = (
        f"startswith({expr}, '{_SENTINEL}') OR {expr} RLIKE r'{_DECIMAL_PATTERN}'"
    )
    return f"IF({is_numeric}, try_cast({_strip_number_markers(expr)} AS double), NULL)"


def _parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp, defaulting to UTC. A plain cast would also accept ``2026``."""
    has_zone = f"endswith({expr}, 'Z') OR substr({expr}, -6, 1) IN ('+', '-')"
    return f"IF({expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({expr} || IF({has_zone}, '', 'Z') AS timestamp), NULL)"
