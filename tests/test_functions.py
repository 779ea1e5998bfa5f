"""Tests comparing column expressions with exact arithmetic and Python's string handling."""

import unicodedata
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tierhouse.functions.dates import utc_date
from tierhouse.functions.numbers import exact_mean, format_if_positive, rounded_ratio
from tierhouse.functions.text import normalize_email, normalize_text
from tierhouse.sources.raw import create_dataframe

# Each example runs a Spark query, so batch many values into one example.
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

LETTERS = st.sampled_from("aZ éÉ ßıİǆǰΐ \u0301\u030a\t яЯσς🙂'")


def evaluate_expression(spark, expression, rows, schema) -> list:
    return [
        row[0]
        for row in create_dataframe(spark, rows, schema).select(expression).collect()
    ]


def reference_rounded_ratio(numerator: int, denominator: int) -> float:
    hundredths = int(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
    return (hundredths if numerator >= 0 else -hundredths) / 100


@hypothesis_settings
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 10**15)), min_size=50
    )
)
@example(
    pairs=[
        (numerator, denominator)
        for numerator in range(-60, 240)
        for denominator in (1, 3, 8, 40, 200)
    ]
)
@example(pairs=[(575 * 10**12 - 1, 10**15), (575 * 10**12, 10**15), (-(2**63), 1)])
def test_ratio_is_rounded_exactly(spark, pairs):
    ratios = evaluate_expression(
        spark, rounded_ratio(F.col("a"), F.col("b")), pairs, "a bigint, b bigint"
    )
    assert ratios == [
        reference_rounded_ratio(numerator, denominator)
        for numerator, denominator in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    pairs = [(1, 0), (0, 0), (None, 2), (2, None)]
    assert (
        evaluate_expression(
            spark, rounded_ratio(F.col("a"), F.col("b")), pairs, "a bigint, b bigint"
        )
        == [None] * 4
    )


@hypothesis_settings
@given(
    groups=st.lists(
        st.lists(st.integers(0, 10**12), min_size=1, max_size=7), min_size=20
    )
)
@example(groups=[[10, 20, 30], [7, 7, 7], [58, 12]])
def test_exact_mean_rounds_to_nearest_double(spark, groups):
    rows = [
        (group_id, hundredths / 100)
        for group_id, group in enumerate(groups)
        for hundredths in group
    ]
    means_df = (
        create_dataframe(spark, rows, "g int, v double")
        .groupBy("g")
        .agg(exact_mean(F.col("v")))
    )
    assert dict(means_df.collect()) == {
        group_id: float(Fraction(sum(group), 100 * len(group)))
        for group_id, group in enumerate(groups)
    }


def test_format_if_positive_matches_python_rounding(spark):
    values = [
        hundredths / (100 * row_count)
        for hundredths in range(1, 3000)
        for row_count in (1, 2, 3, 5)
    ]
    values += [1200.0, 1234567.25, 1e15 + 0.25]
    labels = evaluate_expression(
        spark,
        format_if_positive(F.col("v")),
        [(value,) for value in values],
        "v double",
    )
    assert labels == [f"{value:.1f}" for value in values]
    assert (
        evaluate_expression(
            spark,
            format_if_positive(F.col("v")),
            [(0.0,), (-1.0,), (None,)],
            "v double",
        )
        == [None] * 3
    )


@hypothesis_settings
@given(texts=st.lists(st.text(LETTERS, max_size=6), min_size=50))
@example(texts=["", "  ", " Orléa ", "Orle\u0301a", "straße", "\tx\t", "plain"])
def test_normalize_text_follows_unicode_rules(spark, texts):
    normalized = evaluate_expression(
        spark,
        normalize_text(F.col("t")),
        [(text,) for text in [*texts, None]],
        "t string",
    )
    assert normalized == [
        unicodedata.normalize("NFC", text.strip(" ").upper()) or None for text in texts
    ] + [None]


def test_normalize_email_lowercases_only_ascii(spark):
    # Synthetic addresses. The fourth starts with the Kelvin sign, which Unicode lowercasing would map to "k".
    cases = {
        " Ann@X.example ": "ann@x.example",
        "ÉA@x": "Éa@x",
        "\tA@x": "\ta@x",
        "\u212aA": "\u212aa",
    }
    cases |= {" ": None, None: None}
    assert evaluate_expression(
        spark, normalize_email(F.col("e")), [(email,) for email in cases], "e string"
    ) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_ignores_the_session_time_zone(spark, zone):
    cases = {
        datetime(2025, 1, 6, tzinfo=UTC): date(2025, 1, 6),
        datetime(2025, 1, 5, 23, 59, 59, 999999, UTC): date(2025, 1, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): date(1969, 12, 31),
        None: None,
    }
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark,
            utc_date(F.col("t")),
            [(timestamp,) for timestamp in cases],
            "t timestamp",
        ) == list(cases.values())
