"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from slipbook.functions import dates, money, names, slips


def assert_maps(spark, column_fn, data_type: str, expected: dict) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_percentages_match_numpy_rounding_and_python_formatting(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 4000)
        for numerator in range(denominator + 1)
    ]
    percentages_df = spark.createDataFrame(pairs, "part long, whole long").select(
        "*", money.percent("part", "whole"), money.format_percent("part", "whole")
    )
    for numerator, denominator, percentage, formatted in percentages_df.collect():
        assert percentage == np.round(numerator / denominator * 100, 2)
        assert formatted == f"{numerator / denominator * 100:.2f}%"


def test_currency_rounds_half_cents_to_even(spark):
    expected = {
        Decimal("12345.6"): "R$ 12,345.60",
        Decimal("0.125"): "R$ 0.12",
        Decimal("0.135"): "R$ 0.14",
        Decimal("-0.75"): "R$ -0.75",
        Decimal("-0.001"): "R$ 0.00",
        Decimal("123456789012345678901.01"): "R$ 123,456,789,012,345,678,901.01",
    }
    assert_maps(spark, money.format_currency, "decimal(38,4)", expected)


def test_differences_round_half_cents_away_from_zero(spark):
    payments = [
        (Decimal(amount), Decimal(1)) for amount in ("1.005", "0.995", "1.0049")
    ]
    df = spark.createDataFrame(
        payments, "valorpagamento decimal(19,4), valor decimal(19,4)"
    )
    differences = [
        str(row[0]) for row in df.select(slips.rounded_excess_amount()).collect()
    ]
    assert differences == ["0.01", "-0.01", "0.00"]


def test_billing_months_are_parsed_strictly(spark):
    invalid_months = [
        "2025-13",
        "2025-1",
        " 2025-01",
        "2025-01\n",
        "1899-12",
        "٢٠٢٥-01",
        "",
        None,
    ]
    expected = {"2025-03": date(2025, 3, 1), "12/1900": date(1900, 12, 1)}
    assert_maps(
        spark,
        dates.parse_billing_month,
        "string",
        expected | dict.fromkeys(invalid_months),
    )


def test_month_and_week_start_dates():
    assert dates.month_start(date(2026, 3, 31), -4) == date(2025, 11, 1)
    assert dates.week_start(date(2026, 3, 1), 1) == date(2026, 3, 2)
    starts = dates.month_starts(after=date(2025, 11, 1), until=date(2026, 1, 1))
    assert starts == [date(2025, 12, 1), date(2026, 1, 1)]


def test_file_and_sheet_names(spark):
    def build_file_name(entry):
        return names.entry_file_name("relatorio", entry, datetime(2026, 3, 2, 6))

    assert_maps(
        spark,
        build_file_name,
        "string",
        {"SÃO Luís": "relatorio_são_luís_20260302_060000.xlsx"},
    )
    assert_maps(
        spark, names.sheet_name, "string", {"[a]:*?/\\": "_a______", "é" * 31: "é" * 30}
    )
    expected_is_safe = {
        "a:b": True,
        "../a": False,
        "a\\b": False,
        "a\n": False,
        "é" * 128: False,
    }
    assert_maps(spark, names.is_safe_file_name, "string", expected_is_safe)
