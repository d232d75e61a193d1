"""Tests for file name, CSV field, number and timestamp parsing, with deliberately malformed inputs."""

import csv
import itertools
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesmart.functions import amounts, csv_text, file_names, parsing
from salesmart.functions.calendar import Period
from salesmart.functions.exact import round_divide
from salesmart.schema import INT, QUANTITY
from tests.builders import create_df, lines, collect_sorted_rows


def evaluate(spark, column_fn, texts) -> dict:
    input_df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_sorted_rows(input_df.select("text", column_fn(F.col("text")))))


PARSERS = {
    "whole number": (
        lambda text: parsing.parse_integer(text, INT),
        {
            "7": 7,
            " +007 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.5": None,
            "7\t": None,
            " ": None,
        },
    ),
    "decimal": (
        lambda text: parsing.parse_decimal(text, QUANTITY),
        {
            "1.0005": "1.001",
            "-.0005": "-0.001",
            "3.": "3.000",
            "999999999.9995": None,
            "1e3": None,
            "1,5": None,
        },
    ),
    "iso time": (
        parsing.parse_text_time,
        {
            "2024-03-10T02:30:00": "2024-03-10 02:30:00",
            " 2024-02-29 23:59:59 ": "2024-02-29 23:59:59",
            "2023-02-29 10:00:00": None,
            "2024-01-01 24:00:00": None,
            "2024-01-01 10:00:60": None,
            "2024-01-01 10:00:00Z": None,
            "2024-01-01": None,
        },
    ),
    "day-first time": (
        parsing.parse_day_first_time,
        {
            "1-2-2024 3:4:5": "2024-02-01 03:04:05",
            "01-13-2024 00:00:00": None,
            "2024-02-01 03:04:05": None,
        },
    ),
    "epoch time": (
        parsing.parse_epoch_time,
        {
            "1710037800": "2024-03-10 02:30:00",
            "-1": "1969-12-31 23:59:59",
            "253402300799": "9999-12-31 23:59:59",
            "253402300800": None,
            "9223372036854775807": None,
            "1.5": None,
        },
    ),
    "dialect": (
        csv_text.dialect_of,
        {
            "ts,bill_no;x": "semicolon",
            "ts,bill_no,x": "epoch",
            "ts,line_no,bill_no": "standard",
            None: None,
        },
    ),
    "null token": (
        csv_text.unless_null_token,
        {
            "": None,
            "NA": None,
            "None": None,
            "none": "none",
            " NA": " NA",
            "NA,N/A": "NA,N/A",
            "N": "N",
        },
    ),
    "file format": (
        file_names.file_format,
        {"a.CSV": "csv", "a.csv.Parquet": "parquet", "a.csv.tmp": None, "csv": None},
    ),
    "store in a name": (
        lambda file_name: file_names.parse_file_name(file_name)["store_id"],
        {
            "SALES_S01_20240229_T2_r1.csv": "S01",
            "_a.b_20240101.csv": "a.b",
            "SALES__20240101.csv": None,
            "SALES_S01_20230229.csv": None,
            "SALES_S01_2024011.csv": None,
            "SALES_S01.csv": None,
        },
    ),
}


@pytest.mark.parametrize("name", PARSERS)
def test_parser_returns_expected_values(spark, name):
    parser, expected = PARSERS[name]
    assert evaluate(spark, parser, expected) == expected


@pytest.mark.parametrize(
    "separator, dialect", [(",", csv_text.STANDARD), (";", csv_text.SEMICOLON)]
)
def test_split_fields_matches_python_csv_on_all_short_lines(spark, separator, dialect):
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a",;', repeat=length)
    ]

    def parse_line(text):
        fields = csv_text.split_fields(text, F.lit(dialect))
        return F.struct(
            F.transform(fields, csv_text.unquote),
            csv_text.is_malformed(fields, F.lit(99)),
        )

    for text, (fields, has_unclosed_quote) in evaluate(
        spark, parse_line, texts
    ).items():
        assert fields == next(csv.reader([text], delimiter=separator)), text
        assert has_unclosed_quote == (
            len(list(csv.reader([text, "next"], delimiter=separator))) == 1
        ), text


def test_long_quoted_field_is_not_truncated(spark):
    text = '1,"' + 'say ""a,b"" ' * 20_000 + '",2'

    def get_middle_field(line):
        return csv_text.field_at(
            csv_text.split_fields(line, F.lit(csv_text.STANDARD)), F.lit(2)
        )

    assert evaluate(spark, get_middle_field, [text])[text] == 'say "a,b" ' * 20_000


def test_signed_amount_by_line_type(spark):
    cases = [
        ("sale", "2"),
        ("RETURN", "-1"),
        ("Discount", "1"),
        ("DISCOUNT", "-1"),
        ("SALE ", "1"),
        (None, "1"),
        ("SALE", None),
    ]
    lines_df = lines(
        spark,
        *(
            {"line_no": line_no, "line_type": line_type, "qty": qty}
            for line_no, (line_type, qty) in enumerate(cases)
        ),
    )
    actual = collect_sorted_rows(
        lines_df.select("line_no", amounts.round_money(amounts.signed_amount()))
    )
    assert [amount for _, amount in actual] == [
        "20.00",
        "-10.00",
        "-10.00",
        "-10.00",
        "0.00",
        "0.00",
        None,
    ]


def test_round_divide_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [(1, 2), (-1, 2), (4_999_999_999, 10**10), (-(10**30) - 1, 7), (0, 3)]
    operands_df = create_df(spark, "top decimal(38,0), bottom decimal(38,0)", cases)
    for numerator, denominator, actual in operands_df.select(
        "*", round_divide(F.col("top"), F.col("bottom"))
    ).collect():
        quotient = Fraction(int(numerator), int(denominator))
        assert actual == int(abs(quotient) + Fraction(1, 2)) * (
            1 if quotient > 0 else -1
        )


def test_period_rejects_start_after_end():
    december = Period.month(2024, 12)
    assert str(december.end) == "2025-01-01"
    with pytest.raises(ValueError):
        Period(december.end, december.start)
