"""Test column functions on individual values against hand-written expected results."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesift.functions import numbers, text, times


def evaluate_column_function(spark, function, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def test_parses_both_date_formats_without_dst_shift(spark):
    expected = {
        "2025-03-04 10:20:30": datetime(2025, 3, 4, 10, 20, 30),
        "04.03.2025 10:20": datetime(2025, 3, 4, 10, 20),
        "29.02.2024 00:00": datetime(2024, 2, 29),
        "31.03.2024 02:30": datetime(2024, 3, 31, 2, 30),
    }
    assert evaluate_column_function(spark, times.parse_time, expected) == expected


def test_malformed_and_out_of_range_dates_parse_to_null(spark):
    malformed = [None, "", "2025-03-04", "2025-03-04 10:20:30\n", " 04.03.2025 10:20"]
    out_of_range = ["2025-02-30 10:00:00", "2025-01-01 24:00:00", "2025-01-01 23:59:60"]
    year_zero = ["0000-01-01 00:00:00", "01.01.0000 00:00"]
    parsed = evaluate_column_function(
        spark, times.parse_time, malformed + out_of_range + year_zero
    )
    assert set(parsed.values()) == {None}


def test_formats_timestamps_without_dst_shift(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 59, 999_999)

    def format_timestamp(time):
        return F.struct(
            times.format_iso(time),
            times.format_dmy(time),
            times.truncate_to_month(time),
        )

    formatted = evaluate_column_function(
        spark, format_timestamp, [dst_gap_time], "timestamp_ntz"
    )[dst_gap_time]
    assert formatted == ("2024-03-31 02:30:59", "31.03.2024 02:30", date(2024, 3, 1))


def test_parse_quantity_accepts_only_plain_positive_integers(spark):
    invalid = [None, "", "0", "-1", "02", " 2", "2.0", "2\n", "２", "2147483648"]
    expected = {"2": 2, "2147483647": 2147483647, **dict.fromkeys(invalid)}
    assert evaluate_column_function(spark, numbers.parse_quantity, expected) == expected


def test_parse_price_strips_dollar_signs_and_treats_commas_as_decimal_separators(spark):
    valid = {
        "$12.50": "12.50",
        " 12,5 ": "12.50",
        "1,234": "1.23",
        "0.005": "0.01",
        "0": "0",
    }
    invalid = [
        None,
        "1,234.50",
        "$ 5",
        "-1.00",
        "1e2",
        "€5",
        ".50",
        "5.",
        "99999999.995",
    ]
    expected = {raw: Decimal(price) for raw, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate_column_function(spark, numbers.parse_price, expected) == expected


def test_prices_of_any_length_are_rounded_once(spark):
    expected = {
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "1.005": Decimal("1.01"),
    }
    assert evaluate_column_function(spark, numbers.parse_price, expected) == expected


def test_unknown_statuses_pass_through_and_unknown_countries_become_null(spark):
    statuses = {
        "CANCELED ": "cancelled",
        " Paid": "paid",
        "Lost": "lost",
        "paid\t": "paid\t",
    }
    countries = {
        "pl": "Poland",
        " SPAIN ": "Spain",
        "France": None,
        "Poland\xa0": None,
        None: None,
    }
    assert evaluate_column_function(spark, text.normalize_status, statuses) == statuses
    assert (
        evaluate_column_function(spark, text.standardize_country, countries)
        == countries
    )


def test_ratios_round_half_away_from_zero_including_near_ties(spark):
    rng = random.Random(1)
    pairs = [(20100, 20000), (-20100, 20000), (1005 * 10**18 - 1, 10**21), (1, -200)]
    pairs += [
        (rng.randrange(-(10**21), 10**21), rng.randrange(1, 10**n))
        for n in range(1, 22)
    ]
    pairs = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    with localcontext(prec=100):
        expected = {
            (a, b): (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
        }
    expected[Decimal(1), Decimal(0)] = None

    def compute_ratio(pair):
        return numbers.ratio(pair["a"], pair["b"], DecimalType(26, 2))

    pair_type = "struct<a: decimal(26, 2), b: decimal(32, 2)>"
    assert (
        evaluate_column_function(spark, compute_ratio, expected, pair_type) == expected
    )
