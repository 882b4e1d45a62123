import hashlib
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import lit

from dealerlake.functions import hashing, measures, parsing, text
from dealerlake.periods import validate_period
from dealerlake.quality.payments import spreadsheet_amount
from dealerlake.session import session_settings
from tests.support import make_df, collect_sorted


def evaluate(spark, column_fn, inputs) -> dict:
    df = make_df(spark, "text string", [(value,) for value in inputs])
    return dict(collect_sorted(df.select("text", column_fn("text"))))


def test_national_number_strips_non_digits_and_country_code(spark):
    cases = {
        "+51 999-888-777": "999888777",
        "51999888777": "999888777",
        "999888777\n": "999888777",
        "0051999888777": "0051999888777",
        "519998887": "519998887",
        "5199988877": "5199988877",
        "９９９８８８７７７": "",
        "S/N": "",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, text.national_number, cases) == cases


def test_parse_amount_accepts_only_valid_numbers(spark):
    valid = {
        "1,005": "1.01",
        "-0,005": "-0.01",
        "1e3": "1000",
        " +.5\t": "0.5",
        "7.": "7",
    }
    valid |= {
        "1e-999999999": "0",
        "0e99": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "1.234,56",
        "S/ 12,50",
        "NaN",
        "",
        ".",
        "１２",
        "1e999999999",
        "9" * 17,
        "\x011",
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    cases |= dict.fromkeys([*invalid, None])
    assert evaluate(spark, parsing.parse_amount, cases) == cases


def test_parse_amount_matches_python_decimal_on_random_input(spark):
    def parse_with_decimal(raw):
        try:
            number = Decimal(raw.replace(",", ".")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        except InvalidOperation:
            return None
        return number if abs(number) < 10**16 else None

    rng = random.Random(1)
    inputs = {
        "".join(rng.choices("0015599.,-+e ", k=rng.randint(1, 7))) for _ in range(20000)
    }
    assert evaluate(spark, parsing.parse_amount, inputs) == {
        raw: parse_with_decimal(raw) for raw in inputs
    }


def test_spreadsheet_amount_parses_currency_and_accounting_formats(spark):
    cases = {
        "S/ 1.234,56": Decimal("1234.56"),
        "1,234,567.891": Decimal("1234567.89"),
        "(12,50)": Decimal("-12.50"),
        "1.234": Decimal("1.23"),
        "1.234.567": Decimal("1234567.00"),
        "-1,234,567": Decimal("-1234567.00"),
        " (S/. 7) ": Decimal("-7.00"),
        "12 50": None,
        "12S/50": None,
        "1.234.56": None,
        "1.23,4": None,
        "#N/D": None,
    }
    assert evaluate(spark, spreadsheet_amount, cases) == cases


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = ["29/02/2025", "1/3/2025", " 01/03/2025", "01/03/2025\n", "01/03/+2025"]
    invalid += ["01/01/0000", None]
    cases = {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_date, cases) == cases


def test_parse_date_accepts_day_skipped_in_session_time_zone(spark):
    cases = {"30/12/2011": date(2011, 12, 30)}
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert evaluate(spark, parsing.parse_date, cases) == cases


def test_parse_minute_uses_utc_during_local_dst_gap(spark):
    invalid = [
        "01/03/2025",
        "01/03/2025 24:00",
        "01/03/2025 9:05",
        "01/03/2025 09:05:33",
    ]
    cases = {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    } | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_minute, cases) == cases


def test_timestamps_are_formatted_in_utc_for_hashing(spark):
    cases = {
        "02/11/2025 06:30": "2025-11-02 06:30:00",
        "01/01/1900 00:01": "1900-01-01 00:01:00",
    }
    actual = evaluate(
        spark,
        lambda name: hashing.format_utc_timestamp(parsing.parse_minute(name)),
        cases,
    )
    assert actual == cases


def test_fingerprint_treats_null_as_empty_string(spark):
    hash_inputs = {"ñ": "ñ||x", "": "||x", None: "||x"}
    cases = {
        value: hashlib.sha256(payload.encode()).hexdigest()
        for value, payload in hash_inputs.items()
    }
    assert (
        evaluate(spark, lambda name: hashing.fingerprint(name, lit("x")), cases)
        == cases
    )


def test_shape_masks_only_ascii(spark):
    cases = {"+51 9ñZ９": "+99 9ñA９", None: None}
    assert evaluate(spark, text.shape, cases) == cases


def test_percentage_rounds_half_up_and_handles_zero_denominator(spark):
    counts_df = make_df(
        spark, "part bigint, whole bigint", [(0, 0), (1, 32), (201, 20000), (2, 3)]
    )
    percentages_df = counts_df.select(measures.percentage("part", "whole"))
    assert collect_sorted(percentages_df) == [(None,), (1.01,), (3.13,), (66.67,)]


@pytest.mark.parametrize(
    "period", ["2025-3", "2025-13", "202503", "2025-03\n", "２０２５-03", ""]
)
def test_validate_period_rejects_malformed_input(period):
    with pytest.raises(ValueError, match="YYYY-MM"):
        validate_period(period)
