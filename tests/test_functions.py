from __future__ import annotations

import csv
import random
import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from dunlake.functions import cells, dates, money, names, text
from dunlake.periods import month_end, month_ends
from dunlake.sources.records import from_records
from tests.samples import INFINITY, NAN
from tests.support import assert_rows_equal


def assert_maps(spark, column_fn, cases, input_type="string"):
    """Assert that a column function maps each input in `cases` to its expected output."""
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    df = from_records(
        spark,
        enumerate(value for value, _ in cases),
        f"case_no int, value {input_type}",
    )
    assert_rows_equal(
        df.select("*", column_fn(F.col("value"))),
        [(case_no, *case) for case_no, case in enumerate(cases)],
    )


def test_parse_date_handles_supported_and_invalid_formats(spark, either_mode):
    equivalent_dates = [
        "2024-01-31",
        "31/01/2024",
        "01/31/2024",
        "2024-01-31 10:20:30",
        "2024-01-31T10:20",
        "\t2024-01-31 ",
    ]
    invalid_dates = [
        "29/02/2023",
        "2024-02-30",
        "31-01-2024",
        "20240131",
        "31/01/2024 10:20",
        "3/4/2024",
        " 31/01/2024",
    ]
    invalid_dates += [
        "2024/01/31",
        "31/01/2024\n",
        "00/00/0000",
        "0000-01-01",
        "202401",
        "-2024-01-01",
        "abc",
        "",
        None,
    ]
    edge_cases = {
        "03/04/2024": date(2024, 4, 3),
        "29/02/2024": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "2024": date(2024, 1, 1),
        "2024-02": date(2024, 2, 1),
        "0001-01-01": date(1, 1, 1),
    }
    cases = (
        dict.fromkeys(equivalent_dates, date(2024, 1, 31))
        | dict.fromkeys(invalid_dates)
        | edge_cases
    )
    assert_maps(spark, dates.parse_date, cases)


def test_parse_date_matches_sequential_format_fallback(spark):
    rng = random.Random(1)
    date_strings = [
        f"{first:02}/{second:02}/{year}"
        for first in range(33)
        for second in range(33)
        for year in (2023, 2024)
    ]
    # Generate synthetic malformed dates by replacing or deleting one character.
    for _ in range(4000):
        chars = list(
            rng.choice(["2024-02-29", "12/11/2025", "2025-1-7 10", "2025-07", "2025"])
        )
        chars[rng.randrange(len(chars))] = rng.choice(
            ["", "0", "9", "/", "-", " ", "T", "x", "é", "٣"]
        )
        date_strings.append("".join(chars))

    value = F.col("value")
    attempts = [
        F.try_to_date(value, pattern)
        for pattern in ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
    ]
    parsed_date = F.coalesce(*attempts, value.try_cast("date"))
    expected = F.when(F.year(parsed_date).between(1, 9999), parsed_date)
    df = from_records(
        spark, [(date_string,) for date_string in set(date_strings)], "value string"
    )
    assert df.filter(~dates.parse_date(value).eqNullSafe(expected)).collect() == []


def test_detects_date_format_and_ambiguity(spark):
    format_cases = {
        "03/04/2024": "day_first",
        "01/31/2024": "month_first",
        "2024": "iso",
    }
    assert_maps(
        spark, dates.date_reading, format_cases | {"x": "unreadable", None: "missing"}
    )
    ambiguity_cases = {
        "03/04/2024": True,
        "04/04/2024": False,
        "13/04/2024": False,
        "2024-03-04": False,
        None: False,
    }
    assert_maps(spark, dates.is_ambiguous_date, ambiguity_cases)


def test_normalize_code_preserves_tabs_and_accents(spark):
    cases = {
        " Crédito ": "CRÉDITO",
        "\tsms ": "\tSMS",
        "en  mora": "EN  MORA",
        "straße": "STRASSE",
    }
    assert_maps(spark, text.normalize_code, cases | {"  ": "", None: None})


def test_fold_text_matches_unicode_decomposition(spark):
    def normalize_text(value):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if not unicodedata.category(c).startswith("M")
        )
        return re.sub("[^A-Z0-9]+", " ", unaccented.upper()).strip()

    code_points = [
        *range(1, 0x590),
        *range(0x1E00, 0x2200),
        *range(0xFB00, 0xFB07),
        0x1F600,
    ]
    assert_maps(
        spark,
        text.fold_text,
        {
            value: normalize_text(value)
            for value in (f" a{chr(code_point)}b." for code_point in code_points)
        },
    )


def test_to_cents_matches_decimal_half_up_rounding(spark, either_mode):
    rng = random.Random(2)
    amounts = [1.005, 2.675, -0.125, 0.004, 1e-9, 9999999999999.99, 0.1 + 0.2]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in (4, 8, 14)
        for _ in range(300)
    ]
    valid_cases = [
        (a, int(Decimal(repr(a)).scaleb(2).to_integral_value(ROUND_HALF_UP)))
        for a in amounts
    ]
    invalid_cases = [
        (amount, None) for amount in (None, NAN, INFINITY, -INFINITY, 1e13, -1e300)
    ]
    assert_maps(spark, money.to_cents, valid_cases + invalid_cases, "double")


def test_safe_divide_returns_null_for_zero_or_null_denominator(spark, either_mode):
    cases = [(0.0, None), (-0.0, None), (None, None), (-4.0, -0.25), (NAN, NAN)]
    assert_maps(
        spark,
        lambda denominator: money.safe_divide(F.lit(1.0), denominator),
        cases,
        "double",
    )


def test_zero_fill_preserves_nan_and_balances_can_be_negative(spark):
    assert_maps(spark, money.or_zero, [(None, 0.0), (NAN, NAN), (2.5, 2.5)], "double")
    assert_maps(
        spark,
        lambda debt: money.outstanding_balance(debt, F.lit(3.0)),
        [(None, -3.0), (5.0, 2.0)],
        "double",
    )


def test_split_cells_matches_csv_reader(spark):
    lines = [
        "a,b",
        "a,,",
        ",",
        '"a,b",c',
        '"say ""hi""",""',
        " a , b ",
        '"' + "long, " * 5000 + '",x',
    ]
    cases = {line: next(csv.reader([line])) for line in lines}
    assert_maps(
        spark, lambda line: F.transform(cells.split_cells(line), cells.unquote), cases
    )


def test_parses_ids_and_amounts_with_null_for_invalid_values(spark, either_mode):
    invalid_ids = [
        "7.0",
        " 7",
        "7 ",
        "7\t",
        "s/n",
        "9223372036854775808",
        "1e2",
        "٣",
        "+",
        "",
        None,
    ]
    id_cases = {"007": 7, "+7": 7, "-9223372036854775808": -(2**63)} | dict.fromkeys(
        invalid_ids
    )
    assert_maps(spark, cells.read_id, id_cases)

    amount_cases = {
        " 9.5 ": 9.5,
        "166242E-2": 1662.42,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": NAN,
        "-Inf": -INFINITY,
    }
    amount_cases |= dict.fromkeys(
        ["9,50", "S/ 9.50", "12d", "0x1p3", "nan", "N/A", "\t1", "."]
    )
    assert_maps(spark, cells.read_amount, amount_cases)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([" 007 ", "-1", None], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "2.5e3"], "double"),
        (["1", "1E3"], "double"),
        (["TRUE", "false", None], "boolean"),
        (["true", "1"], "string"),
        (["2024-01-31"], "string"),
        (["1", " "], "string"),
        ([None], "double"),
    ],
)
def test_infers_column_type(spark, values, expected):
    df = from_records(spark, [(value,) for value in values], "cell string")
    assert df.agg(cells.infer_column_type(F.col("cell"))).first()[0] == expected


def test_header_normalization_is_consistent_between_python_and_spark(spark):
    headers = [" Fecha  Pago\t", "Fec. Venc.", "AÑO ", ""]
    assert [names.snake_name(header) for header in headers] == [
        "fecha__pago",
        "fec._venc.",
        "año",
        "",
    ]
    assert names.lower_name(" Fecha Pago ") == "fecha pago"
    assert_maps(
        spark,
        names.lower_names,
        {header: names.lower_name(header) for header in headers},
    )
    assert_maps(
        spark,
        names.snake_names,
        {header: names.snake_name(header) for header in headers},
    )


def test_month_ends():
    assert month_end(date(2024, 1, 1), -1) == date(2023, 12, 31)
    assert month_ends(date(2023, 12, 5), date(2024, 2, 1)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
