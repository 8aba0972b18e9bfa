"""Tests for column expressions. All personal data in this module is synthetic."""

from bisect import bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import csv_fields, masking, money, text, times
from ledgerlake.functions.search import search_sorted
from tests.helpers import at, collect_rows


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression on column `value` against an input-to-output dict."""

    def assert_expression(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = frame(f"value {data_type}", *[(value,) for value in expected])
        assert dict(collect_rows(input_df.select("value", expression))) == expected

    return assert_expression


def test_trimming_removes_spaces_only(check):
    expected = {" décor ": "DÉCOR", "\ta\xa0": "\tA\xa0", "  ": "", None: None}
    check(text.upper_trimmed("value"), expected)


def test_blank_text_becomes_unknown(check):
    expected = {None: "UNKNOWN", "  ": "UNKNOWN", " x ": "X", "\t": "\t"}
    check(text.upper_or_unknown("value"), expected)


def test_email_domain_handles_malformed_and_null_input(check):
    check(
        text.email_domain("value"),
        {"a@b": "b", "a@b@c": "b", "a@": "", "ab": None, None: None},
    )


def test_folder_names_are_safe_and_distinct(frame):
    values = ["a/b", "a b", "A/B", "..", "", "é", "è", "x" * 999, "x" * 1000]
    names_df = frame("value string", *[(value,) for value in values]).select(
        text.safe_folder_name("value")
    )
    folder_names = {name for (name,) in collect_rows(names_df)}
    assert len(folder_names) == len(values)
    assert all(
        name.isascii() and "/" not in name and len(name) < 100 for name in folder_names
    )


def test_sql_literal_escapes_special_characters(spark):
    raw_text = "it's \\' 100% `odd`"
    assert spark.sql(f"SELECT {text.to_sql_literal(raw_text)}").first()[0] == raw_text


def test_parse_timestamp_accepts_supported_formats(check):
    expected = {
        "2026-03-01": at("2026-03-01"),
        "  2026-03-01 10:20:30 ": at("2026-03-01 10:20:30"),
        "2026-03-01T10:20:30.5Z": at("2026-03-01 10:20:30.500"),
        "2026-03-01T00:20:30.000001+09:30": at("2026-02-28 14:50:30.000001"),
    }
    check(times.parse_timestamp("value"), expected)


def test_parse_timestamp_returns_null_for_invalid_input(check):
    invalid_values = [
        "2026",
        "2026-3-1",
        "2026-02-29",
        "2026-03-01T10:20",
        "2026-03-01Z",
        "now",
        None,
    ]
    check(
        times.parse_timestamp("value"),
        dict.fromkeys([*invalid_values, "2026-03-01T24:00:00"]),
    )


def test_utc_date_handles_pre_epoch_timestamps(check):
    expected = {
        at("1969-12-31 23:59:59.999"): date(1969, 12, 31),
        at("1970-01-01"): date(1970, 1, 1),
    }
    check(times.utc_date("value"), expected, "timestamp")


def test_age_uses_average_year_length_and_is_negative_for_future_dates(check):
    expected = {
        date(2004, 4, 29): 22,
        date(2025, 5, 1): 0,
        date(2026, 5, 2): -1,
        None: None,
    }
    check(times.age_in_years(date(2026, 5, 1), "value"), expected, "date")


def test_money_sums_are_exact(frame):
    amounts_df = frame("amount double", (1e12,), *[(0.01,)] * 1000, (-1e12,), (None,))
    assert amounts_df.agg(money.money_sum("amount")).first()[0] == 10.0


def test_half_cents_round_away_from_zero(check):
    check(
        money.from_cents("value"),
        {100.5: 1.01, -100.5: -1.01, 0.4: 0.0, None: None},
        "double",
    )


MASKING_CASES = {
    "ssn": {"900-18-1750": "XXX-XX-1750", "12": "XXX-XX-12", None: None},
    "phone": {"(000) 555-4150": "(***) ***-4150", "": "(***) ***-"},
    "account": {"000056789012": "********9012"},
    "email": {
        "dora.vale@post.example": "do***@post.example",
        "a@x": "a@***@x",
        "nobody": None,
    },
    "address": {
        "3833 Elm Row": "Elm Row",
        "12b Elm Row": "12b Elm Row",
        "Elm 7 Row": "Elm 7 Row",
    },
}


@pytest.mark.parametrize("kind", MASKING_CASES)
def test_column_masks_match_sql_functions(spark, check, kind):
    masking.register_masks(spark)
    check(masking.mask(kind, "value"), MASKING_CASES[kind])
    check(F.expr(f"mask_{kind}(value)"), MASKING_CASES[kind])


def test_masks_accept_numeric_input(check):
    check(masking.mask("account", "value"), {123456789012: "********9012"}, "bigint")


def test_strict_masks_fully_redact_short_values(check):
    ssn_cases = {"1750": "XXX-XX-", "900181750": "XXX-XX-1750"}
    check(masking.mask("ssn", "value", strict=True), ssn_cases)
    check(
        masking.mask("email", "value", strict=True),
        {"al@post.example": "***@post.example"},
    )


def test_csv_lines_split_into_unquoted_fields(check):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        '5" nail, "x"': ['5" nail', ' "x"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a,"open': None,
        '"a"b,c': None,
    }
    check(csv_fields.split_line(F.col("value")), expected)


def test_csv_numeric_parsing_is_strict(check):
    invalid_cases = dict.fromkeys(["+1", " 1", "1e3", "1.", ".5", "1,5", "NaN", "1\n"])
    check(
        csv_fields.parse_as(F.col("value"), "bigint"),
        {"-007": -7, str(2**63): None, **invalid_cases},
    )
    check(
        csv_fields.parse_as(F.col("value"), "double"),
        {"-1.50": -1.5, "3": 3.0, **invalid_cases},
    )


@pytest.mark.parametrize("cuts", [[], [3], [1, 1, 4, 4], list(range(0, 14, 2))])
def test_binary_search_matches_bisect(check, cuts):
    expected = {value: bisect_right(cuts, value) for value in range(-1, 15)}
    check(
        search_sorted(F.col("value"), cuts, "bigint"), {**expected, None: 0}, "bigint"
    )
