import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tillkeeper.functions import dates, money, text


def evaluate(spark, *columns):
    return collect_tuples(spark.range(1).select(*columns))[0]


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_averages_and_percentages_match_exact_arithmetic(spark):
    rng = random.Random(5)

    def random_amount(digits):
        return Decimal(rng.choice([-1, 1]) * rng.randrange(1, 10**digits)).scaleb(-4)

    rows = [
        (random_amount(rng.randint(1, 18)), random_amount(rng.randint(1, 18)), n)
        for n in range(1, 300)
    ]
    df = spark.createDataFrame(rows, "a decimal(29,4), b decimal(19,4), n long")
    results = df.select(money.average(df.a, df.n), money.percentage(df.a, df.b))
    assert collect_tuples(results) == [
        (
            round_half_up(Fraction(a) / n, 4),
            round_half_up(100 * Fraction(a) / Fraction(b), 2),
        )
        for a, b, n in rows
    ]


def test_average_just_below_midpoint_rounds_down_for_large_counts(spark):
    total = F.lit(Decimal("49999999.9999")).cast(money.MONEY_TOTAL)
    assert evaluate(spark, money.average(total, F.lit(10**12))) == (0,)


def test_division_by_zero_or_null_returns_null(spark):
    one, zero, null = (F.lit(value).cast(money.MONEY) for value in (1, 0, None))
    assert evaluate(
        spark, money.percentage(one, zero), money.percentage(one, null)
    ) == (None, None)


def test_blank_and_email_checks(spark):
    def apply_check(check, *values):
        return evaluate(
            spark, *(check(F.lit(value).cast("string")) for value in values)
        )

    assert apply_check(text.is_blank, None, "", "  ", "\t") == (True, True, True, False)
    assert apply_check(text.looks_like_email, "@.", "@\n.", ".@", None) == (
        True,
        True,
        False,
        False,
    )


def test_extract_statement_uses_byte_offsets_with_two_bytes_per_character(spark):
    expected = {
        (0, -1): "abcdef",
        (2, 6): "bcd",
        (3, 6): "bc",
        (4, 2**31 - 1): "cdef",
        (4, 3): "",
        (2**31 - 1, -(2**31)): "",
        (20, -1): "",
        (-2, 4): None,
        (0, None): None,
    }
    statement_cols = (
        text.extract_statement(F.lit("abcdef"), F.lit(start), F.lit(end).cast("int"))
        for start, end in expected
    )
    assert evaluate(spark, *statement_cols) == tuple(expected.values())


def test_normalize_query_replaces_literals_and_in_lists_with_placeholders(spark):
    # Synthetic query text.
    normalized = text.normalize_query(
        F.lit("  SELECT *\n\tFROM t2 WHERE a IN (1, 'X y',3) AND b = 'open")
    )
    assert evaluate(spark, normalized) == (
        "select * from t? where a in (?) and b = 'open",
    )


def test_period_defaults_to_year_to_date_and_includes_end_date():
    period = dates.Period.of_days(run_time=datetime(2014, 6, 16, 9, 30))
    assert period == dates.Period(datetime(2014, 1, 1), datetime(2014, 6, 17))
    with pytest.raises(ValueError, match="after end"):
        dates.Period.of_days(date(2013, 2, 1), date(2013, 1, 31))


def test_subtracting_months_preserves_time_and_clamps_to_month_end(spark):
    start = datetime(2012, 3, 31, 7, 8)
    expected = datetime(2011, 2, 28, 7, 8)
    assert dates.months_before(start, 13) == expected
    assert evaluate(spark, dates.minus_months(dates.moment(start), F.lit(13))) == (
        expected,
    )


def test_timestamp_in_dst_gap_is_not_shifted(spark, cluster_like):
    dst_gap_ts = datetime(2013, 10, 20, 0, 30, 0, 1999)
    ms = dates.epoch_ms(dates.moment(dst_gap_ts))
    assert evaluate(
        spark,
        ms,
        dates.hour_start(dates.moment(dst_gap_ts)),
        dates.from_epoch_hours(F.floor(ms / dates.MS_PER_HOUR)),
    ) == (
        (dst_gap_ts - dates.EPOCH) // timedelta(milliseconds=1),
        *[datetime(2013, 10, 20)] * 2,
    )
