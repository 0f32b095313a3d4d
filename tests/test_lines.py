"""Tests for the line parser and text functions. All lines and addresses are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, right

from shoptrail.functions.object_keys import url_decode_key
from shoptrail.functions.privacy import count_emails, count_ips, mask_addresses
from shoptrail.schema import EVENT_COLUMNS, PERSONAL_FIELDS
from shoptrail.sources.lines import is_valid, parse_lines
from tests.awkward import EDGE_CASE_LINES, EDGE_CASE_VALUES
from tests.brute_force import parse_line
from tests.builders import at, event_json, make_df, make_line_rows
from tests.compare import assert_same_rows, get_physical_plan, to_records


def parse_texts(spark, texts):
    return parse_lines(make_df(spark, "raw_lines", make_line_rows(texts)))


def event_json_with_raw_field(raw_field, **fields):
    return f"{event_json(**fields)[:-1]}, {raw_field}}}"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" \t", {"line_status": "blank", "errors": []}),
        ("plain words", {"line_status": "corrupt", "errors": ["CORRUPT"]}),
        (event_json() * 2, {"line_status": "corrupt", "event_id": None}),
        (
            '{"event_id": "x1"}',
            {"line_status": "invalid", "errors": ["V1", "V2", "V5", "V6"]},
        ),
        (
            event_json(product_price="5.5"),
            {"line_status": "valid", "product_price": 5.5},
        ),
        (event_json(product_price="1e3"), {"errors": ["V3"], "product_price": None}),
        (event_json(quantity=2.7), {"errors": ["V4"], "quantity": 2}),
        (
            event_json(event_type="login", product_price=None, quantity=None),
            {"errors": []},
        ),
        (
            event_json(timestamp="2026-01-01T23:30:00-02:00"),
            {"event_timestamp": at(days=1, minutes=90)},
        ),
        (
            event_json(timestamp="2026-01-01 12:00:00"),
            {"event_timestamp": at(hours=12)},
        ),
        (event_json(user_id=17), {"user_id": "17"}),
        (event_json()[:-1] + ', "city": "Last"}', {"city": "Last"}),
        (
            event_json() + ',{"_end_mark":""}]} junk',
            {"line_status": "corrupt", "event_id": None},
        ),
        (
            event_json_with_raw_field('"search_results_count":{"a":1,"a":2}'),
            {"line_status": "valid", "search_results_count": None},
        ),
        (
            event_json_with_raw_field(
                '"product_price":{"a":1,"a":2}', event_type="login"
            ),
            {"errors": [], "product_price": None},
        ),
        (event_json_with_raw_field('"user_id":12345678.5'), {"user_id": "12345678.5"}),
        (
            event_json_with_raw_field('"user_id":1e3, "city": 1.50 '),
            {"user_id": "1e3", "city": "1.50"},
        ),
        (
            event_json_with_raw_field('"user_id":[1.50,{"a":-0}], "city":"1.50,"'),
            {"user_id": '[1.50,{"a":-0}]', "city": "1.50,"},
        ),
        (event_json_with_raw_field('"quantity":1e3'), {"errors": [], "quantity": 1000}),
        pytest.param(
            event_json_with_raw_field(f'"x":{[1, "a"] * 50_000}'.replace("'", '"')),
            {"errors": []},
            id="many values",
        ),
    ],
)
def test_parses_known_lines(spark, text, expected):
    assert to_records(parse_texts(spark, [text]).select(*expected)) == [expected]


def test_matches_strict_parser_on_malformed_lines(spark):
    rng = random.Random(1)
    intact_lines = [
        event_json(**{name: value})
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    nested_line = '{"user_id": "u", "x": {"a": [1, {"b": "}"}], "c": null}, "quantity": 1e999, "product_price": 1.5}'

    def corrupt_line(text):
        start = rng.randrange(len(text) + 1)
        end = rng.choice((start, start + 1, len(text)))
        return text[:start] + rng.choice(("", *'{}[]",:\t 0-.e')) + text[end:]

    texts = [
        *EDGE_CASE_LINES,
        *intact_lines,
        nested_line,
        *(corrupt_line(text) for text in intact_lines * 40 + [nested_line] * 3000),
    ]
    expected = [
        {"line_text": text, "errors": errors} | (event or dict.fromkeys(EVENT_COLUMNS))
        for text, (event, errors) in zip(texts, map(parse_line, texts))
    ]
    assert_same_rows(
        parse_texts(spark, texts).select("line_text", "errors", *EVENT_COLUMNS),
        expected,
    )


def test_parsed_schema_excludes_pii_fields(spark):
    assert not set(PERSONAL_FIELDS) & set(parse_texts(spark, [event_json()]).columns)


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    parsed_df = parse_lines(spark.read.parquet(f"{sample_dir}/raw_lines.parquet"))
    assert (
        get_physical_plan(parsed_df.filter(is_valid() & (col("city") != ""))).count(
            "from_json"
        )
        == 1
    )


def test_masking_finds_leftmost_longest_addresses(spark):
    rng = random.Random(2)
    fragments = (
        "a",
        "_",
        "@",
        "%40",
        "%",
        ".",
        "1",
        "1.",
        "25.",
        "1234",
        " ",
        "+",
        "-",
        "é",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(5000)]

    def build_expected_row(text):
        without_emails, email_count = re.subn(
            r"[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9.-]+", "[email]", text
        )
        masked, ip_count = re.subn(
            r"[0-9]{1,3}(\.[0-9]{1,3}){3}", "[ip]", without_emails
        )
        return {"text": text, "masked": masked, "emails": email_count, "ips": ip_count}

    result_df = make_df(
        spark, "text string", [{"text": text} for text in texts]
    ).withColumns(
        {
            "masked": mask_addresses("text"),
            "emails": count_emails("text"),
            "ips": count_ips("text"),
        }
    )
    assert_same_rows(result_df, map(build_expected_row, texts))


def test_masking_long_token_takes_linear_time(spark):
    text_col = concat(repeat(lit("x"), col("id").cast("int")), lit(" a@mail.example"))
    assert (
        spark.range(3_000_000, 3_000_001)
        .select(right(mask_addresses(text_col), lit(9)))
        .first()[0]
        == "x [email]"
    )


def test_object_keys_are_url_decoded_strictly(spark):
    expected = {
        "a+b%2B%C3%A9": "a b+é",
        "%EF%BF%BD": "\ufffd",
        "%C3": None,
        "%+1": None,
        "50%": None,
    }
    keys_df = make_df(spark, "key string", [{"key": key} for key in expected])
    assert dict(keys_df.select("key", url_decode_key("key")).collect()) == expected
