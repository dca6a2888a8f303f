"""Tests for parsing untrusted date strings, UTC date conversion and text tokenisation."""

from datetime import UTC, date, datetime

from tests.support import frame, tuples
from wharfline.functions import dates, text


def evaluate(spark, function, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in tuples(df.select(function("value")))]


def test_iso_day_parses_only_valid_dates_in_strict_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024",
        "0000-01-01",
        None,
    ]

    parsed = evaluate(spark, dates.iso_day, ["2024-02-29", "0001-01-01", *invalid])

    assert parsed == [date(2024, 2, 29), date.min] + [None] * len(invalid)


def test_any_day_parses_only_supported_formats(spark):
    valid = ["2024-03-01", "2024/03/01", "01.03.2024", "2024-03-01T23:59:59"]
    invalid = [
        "2024-03-01T24:00:00",
        "1.3.2024",
        "30.02.2024",
        "03/01/2024",
        "2024-03-01 10:00:00",
    ]

    parsed = evaluate(spark, dates.any_day, valid + invalid)

    assert parsed == [date(2024, 3, 1)] * len(valid) + [None] * len(invalid)


def test_utc_day_ignores_session_time_zone(spark):
    instants = [
        datetime(2024, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]

    assert evaluate(spark, dates.utc_day, instants, "timestamp") == [
        ts.date() for ts in instants
    ]


def test_terms_returns_lowercase_alphanumeric_tokens(spark):
    texts = ["Don't re-use_IT, 2x📦Café", "ΟΔΟΣ 東京 İz", "refund² ½", "?!", None]

    assert evaluate(spark, text.terms, texts) == [
        ["don", "t", "re", "use", "it", "2x", "café"],
        ["οδος", "東京", "İz".lower()],
        ["refund²", "½"],
        [],
        [],
    ]


def test_squeeze_collapses_only_spaces_tabs_and_line_breaks(spark):
    texts = [" a \t\r\n b ", " a\fb", " \n", None]

    assert evaluate(spark, text.squeeze, texts) == ["a b", " a\fb", "", None]
