"""Tests for column-level parsing. Inputs are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import rows, table
from tillbook import CategoryRule, Daypart, Settings
from tillbook.functions import bands, identifiers, times
from tillbook.functions.categories import category_label
from tillbook.functions.numbers import parse_number, format_decimal
from tillbook.functions.text import fingerprint, strip
from tillbook.settings import CATEGORY_RULES


def evaluate(spark, expression, texts):
    input_df = table(spark, "cell string", [(text,) for text in texts]).repartition(1)
    return dict(rows(input_df.select("cell", expression)))


def random_texts(alphabet, count=2000, max_length=7):
    rng = random.Random(1)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    }


def test_parse_number_handles_edge_cases(spark):
    expected = {
        " 5.\t": 5,
        "+.5": Decimal("0.5"),
        "1.9900E+02": 199,
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.12344999999999999999999999999999999999999999999": Decimal("0.1234"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "0" * 60 + "7": 7,
        "0e99": 0,
        "1e-999999999": 0,
        **dict.fromkeys(["1e14", "1e2147483647", "1e99999999999", "9" * 400]),
        **dict.fromkeys(
            [None, "", ".", "1,200", "12d", "NaN", "inf", "₹5", "٥", "5\x00", "\xa05"]
        ),
    }
    assert evaluate(spark, parse_number("cell"), expected) == expected


def test_parse_number_matches_python_decimal(spark):
    def parse_with_python(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        number = Decimal(text)
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(number) < 10**14
            else None
        )

    texts = random_texts("00159..e-+ ")
    assert evaluate(spark, parse_number("cell"), texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    expected = {
        "1200": "1200",
        "-0.50": "-0.5",
        "0": "0",
        "1e-4": "0.0001",
        "10.01": "10.01",
    }
    assert evaluate(spark, format_decimal(parse_number("cell")), expected) == expected


def test_timestamps_without_offset_default_to_utc(spark):
    nine_am = datetime(2024, 3, 1, 9)
    expected = {
        "2024-03-01T03:30:00Z": nine_am,
        "2024-03-01 03:30": nine_am,
        " 2024-03-01T09:00+05:30\n": nine_am,
        "2024-02-29T23:30:00-04:00": nine_am,
        "2024-03-01T03:30:00.1234569Z": nine_am.replace(microsecond=123456),
        "2024-03-01": datetime(2024, 3, 1, 5, 30),
        # These two cases fall in the daylight saving gap of the Spark session time zone.
        "2024-03-09T21:00:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 8),
        **dict.fromkeys(
            [None, "", "01/03/2024 03:30", "2023-02-29", "0000-01-01", "2024-3-1"]
        ),
        **dict.fromkeys(
            ["2024-03-01Z", "2024-03-01T24:00", "2024-03-01T03", "2024", "03:30:00"]
        ),
        **dict.fromkeys(
            ["2024-03-01T03:30:60Z", "2024-03-01T03:30:00+0530", "\xa02024-03-01"]
        ),
    }
    local_time = times.to_local_time(times.parse_instant("cell"), "Asia/Kolkata")
    assert evaluate(spark, local_time, expected) == expected


def test_extra_date_formats_parse_or_return_null(spark):
    expected = {
        " 01/03/2024 03:30 ": datetime(2024, 3, 1, 3, 30),
        "2024-03-01": datetime(2024, 3, 1),
        **dict.fromkeys(["31/04/2024 10:00", "1/3/2024 3:30", "01/03/24 03:30"]),
        "01/13/2024 10:00": None,
        **dict.fromkeys(
            ["01/03/2024 03:30:00", "01/03/2024 03:30 Z", "01/03/2024 24:00"]
        ),
    }
    local_time = times.to_local_time(
        times.parse_instant("cell", (times.DAY_FIRST_FORMAT,)), "UTC"
    )
    assert evaluate(spark, local_time, expected) == expected


def test_category_label_uses_first_rule_matching_first_line(spark):
    expected = {
        "Crocheted bags": "Bags",
        "snack food": "Beverages",
        "LIFESTYLE": "Style Studio",
        "\xa0\nSkincare\t": "Skincare",
        "Delivery menu": "Live Menu",
        "x\rteddy": "Teddy",
        **dict.fromkeys(
            [None, "", " ", "Make-up", "Menu (live)", "New\nSkincare", "live\nmenu"]
        ),
    }
    assert evaluate(spark, category_label("cell", CATEGORY_RULES), expected) == expected


def test_rule_patterns_are_literal_except_alternation_and_wildcards(spark):
    rules = (CategoryRule("5%.*a_b|(x)", "Hit"),)
    expected = {
        "5% off a_b": "Hit",
        "(x)": "Hit",
        "5% axb": None,
        "50 a_b": None,
        "x": None,
    }
    assert evaluate(spark, category_label("cell", rules), expected) == expected


def test_strip_matches_python(spark):
    texts = random_texts("a🧸 \t\n\r\xa0\u2003\u2028\x85\u200b")
    assert evaluate(spark, strip("cell"), texts) == {
        text: text.strip() for text in texts
    }


def test_normalise_stock_code(spark):
    expected = {
        "00123.0": "123",
        "\t7.0.0\xa0": "7.0",
        "10.00": "10.00",
        "X007": "X007",
        "0.5": ".5",
        **dict.fromkeys([None, "", "000", "0.0", " "], ""),
    }
    assert (
        evaluate(spark, identifiers.normalise_stock_code("cell"), expected) == expected
    )


def test_extract_first_name(spark):
    expected = {
        "Anne-Marie Roy": "annemarie",
        "Mr. Dev": "mr",
        "José": "jos",
        "12 é\xa03rd\nLine": "rd",
        "None": "none",
        **dict.fromkeys([None, "", "123", "NaN", "n.a.n. Roy", "李"]),
    }
    assert evaluate(spark, identifiers.extract_first_name("cell"), expected) == expected


def test_bands_include_lower_bound_and_start_at_zero(spark):
    expected = {
        "0": 0,
        "49.9999": 0,
        "50": 50,
        "12000": 12000,
        "-0.0001": None,
        "junk": None,
    }
    prices_df = table(spark, "cell string", zip(expected)).withColumn(
        "price", parse_number("cell")
    )
    assert (
        dict(rows(prices_df.select("cell", bands.band_start("price", 50)))) == expected
    )


def test_price_range_rounds_min_down_and_max_up(spark):
    expected = {
        "100": "[100, 100)",
        "100.0001": "[100, 150)",
        "-10": "[-50, 0)",
        "0": "[0, 0)",
    }
    price = parse_number("cell")
    assert (
        evaluate(spark, bands.price_range_label(price, price, 50), expected) == expected
    )


def test_truncate_to_hour_before_and_after_epoch(spark):
    expected = {
        "2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23),
    }
    hour = times.truncate_to_hour(F.col("cell").cast("timestamp_ntz"))
    assert evaluate(spark, hour, expected) == expected


def test_fingerprint_respects_column_boundaries_and_treats_null_as_empty(spark):
    pairs = [("a:1", "b"), ("a", "1:b"), ("ab", ""), ("", "ab"), (None, "ab")]
    digests_df = table(spark, "x string, y string", pairs).select(
        F.hex(fingerprint("x", "y"))
    )
    *distinct_digests, duplicate_digest = rows(digests_df)
    assert len(set(distinct_digests)) == 4
    assert duplicate_digest == distinct_digests[-1]


def test_dayparts_wrap_midnight():
    assert Daypart(22, 2).hours == {22, 23, 0, 1}
    assert (Daypart(19, 6).label, Daypart(0, 12).label) == ("07PM-06AM", "12AM-12PM")


@pytest.mark.parametrize(
    "change",
    [
        {"band_width": 0},
        {"band_width": 12.5},
        {"category_rules": ()},
        {"night": Daypart(18, 6)},
        {"focus_categories": "Skincare"},
        {"focus_categories": ("Bags", "Bags")},
    ],
)
def test_invalid_settings_raise_value_error(change):
    with pytest.raises(ValueError):
        Settings("till-1", **change)
