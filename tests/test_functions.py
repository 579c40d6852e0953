"""Tests comparing cell and text column expressions with their plain Python equivalents."""

import math
import random
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from batchgate.functions import cells, filenames, text, values
from batchgate.session import session_settings
from tests import brute_force, odd_data
from tests.helpers import assert_same_rows


def evaluate(spark, inputs, *expressions, kind="string"):
    return spark.createDataFrame([(value,) for value in inputs], f"cell {kind}").select(
        "cell", *expressions
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing(spark, ansi):
    parts = [
        "",
        "1",
        "0x1p",
        ".",
        "-",
        "+",
        "e",
        "E",
        " ",
        "\t",
        "d",
        "f",
        ",",
        "inf",
        "Infinity",
        "nan",
        "NaN",
    ]
    inputs = {
        *map("".join, product(parts, repeat=3)),
        *odd_data.NUMBERS,
        *odd_data.MISSING_NUMBERS,
        *odd_data.BAD_NUMBERS,
    }
    expected = [
        (
            cell,
            brute_force.number(cell),
            brute_force.is_complete(row),
            brute_force.is_unreadable(row),
        )
        for cell in inputs
        for row in [{"gene_id": "g1", "log2fc": cell}]
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expressions = (
            cells.parse_number("cell"),
            cells.is_valid_number("cell"),
            cells.is_malformed_number("cell"),
        )
        assert_same_rows(evaluate(spark, inputs, *expressions), expected)


def test_number_formatting_round_trips(spark):
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    formatted_df = evaluate(
        spark, numbers, cells.format_number_cell("cell").alias("written"), kind="double"
    )
    assert [
        repr(row[0])
        for row in formatted_df.select(cells.parse_number("written")).collect()
    ] == list(map(repr, numbers))


def test_date_parsing(spark):
    expected_dates = {
        "2024-02-29": date(2024, 2, 29),
        "7/19/26": date(2026, 7, 19),
        "01/02/99": date(2099, 1, 2),
    }
    expected_dates |= {
        "12/31/1999": date(1999, 12, 31),
        "2/29/00": date(2000, 2, 29),
        "NA": None,
        None: None,
    }
    actual_df = evaluate(
        spark,
        [*expected_dates, *odd_data.BAD_DATES],
        cells.parse_date("cell"),
        cells.is_malformed_date("cell"),
    )
    expected = [(cell, parsed, False) for cell, parsed in expected_dates.items()] + [
        (cell, None, True) for cell in odd_data.BAD_DATES
    ]
    assert_same_rows(actual_df, expected)


def test_missing_value_tokens_require_exact_case_sensitive_match(spark):
    non_missing = [" NA", "Na", "NA1000", "None", " "]
    actual_df = evaluate(
        spark, [*non_missing, *brute_force.MISSING_VALUES], cells.as_text("cell")
    )
    assert_same_rows(
        actual_df,
        [(cell, cell) for cell in non_missing]
        + [(cell, None) for cell in brute_force.MISSING_VALUES],
    )


def test_lookalike_functions_match_brute_force(spark):
    # Look-alikes, combining marks that NFC reorders, Hangul jamo, and characters that only NFKC would change.
    alphabet = [
        *brute_force.VARIANTS,
        *"ae ",
        *map(chr, (0x394, 0x3B4, 0x301, 0x323, 0x1100, 0x1161, 0xB5, 0x200B)),
    ]
    rng = random.Random(0)
    inputs = {"".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(2000)}
    expressions = (
        text.replace_variants("cell"),
        text.match_key("cell"),
        text.has_variant("cell"),
        text.format_codepoints("cell", "-"),
    )
    expected = [
        (
            cell,
            canonical,
            brute_force.match_key(cell),
            canonical != cell,
            brute_force.codepoints(cell) or "-",
        )
        for cell in inputs
        for canonical in [brute_force.fold(cell)]
    ]
    assert_same_rows(
        evaluate(spark, [*inputs, None], *expressions),
        [*expected, (None, None, None, False, "-")],
    )


def test_variant_mapping_can_be_extended(spark):
    mapping = text.DELTA_VARIANTS | {"\N{EN DASH}": "-", "]": ")"}
    cell = "\N{INCREMENT}a\N{EN DASH}b]"
    actual_df = evaluate(
        spark,
        [cell],
        text.match_key("cell", mapping),
        text.count_variants("cell", mapping),
    )
    assert_same_rows(actual_df, [(cell, "Δa-b)", 3)])


def test_results_file_names(spark):
    stems = {
        "a.csv": "a",
        "Δ.csv.csv": "Δ.csv",
        ".csv": None,
        "a.CSV": None,
        "sub/a.csv": None,
        "a.csv\n": None,
    }
    stem_expr = F.when(
        filenames.is_results_file(F.col("cell")), filenames.file_stem(F.col("cell"))
    )
    assert_same_rows(evaluate(spark, stems, stem_expr), stems.items())


def test_utc_day(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    actual_df = evaluate(spark, timestamps, values.utc_day("cell"), kind="timestamp")
    assert_same_rows(
        actual_df, [(timestamp, timestamp.date()) for timestamp in timestamps]
    )
