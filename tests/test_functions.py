"""Test the column expression helpers."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from lastleg.functions import clock
from lastleg.functions.numbers import rounded_ratio
from lastleg.functions.status import status_code, status_name
from lastleg.functions.text import is_not_blank
from tests.builders import make_df


def test_status_matching_ignores_only_case_and_accents(spark):
    # Synthetic spelling variants.
    expected = {
        "Delivered": "Delivered",
        "dELIVERED": "Delivered",
        "DÉLÍVERED": "Delivered",
        "De\u0301livere\u0301\u0323d": "Delivered",
        "Pe" + "\u0301" * 40 + "ndingAssignment": "PendingAssignment",
        "Delivered ": None,
        "Delivered\n": None,
        "Deli\u200bvered": None,
        "Picked Up": None,
        "Canceled": None,
        "delivered,dropped": None,
        "": None,
        None: None,
    }
    spellings_df = make_df(
        spark, [(text,) for text in expected], "text string"
    ).withColumn("code", status_code("text"))
    assert dict(spellings_df.select("text", status_name("code")).collect()) == expected


def test_is_not_blank_rejects_only_null_empty_and_space_only_strings(spark):
    expected = {
        None: False,
        "": False,
        "   ": False,
        "\t": True,
        " a ": True,
        "\u00a0": True,
    }
    texts_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(texts_df.select("text", is_not_blank("text")).collect()) == expected


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (2, 3),
        (-1, 8),
        (0, 5),
        (1_004_999_999, 1_000_000_000),
    ]
    pairs_df = make_df(spark, [*pairs, (1, 0), (None, 1)], "a bigint, b bigint")
    actual = [
        row[0]
        for row in pairs_df.select(rounded_ratio(col("a"), col("b"), 2)).collect()
    ]
    assert actual == [
        *((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs),
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_dst_in_session_time_zone(spark):
    times_around_dst = datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 3, 30)
    times_df = make_df(spark, [times_around_dst], "a timestamp_ntz, b timestamp_ntz")
    dst_gap_ts = clock.add_seconds("a", 50 * clock.MINUTE)
    result_df = times_df.select(
        clock.minutes_between("b", "a", 2),
        dst_gap_ts,
        clock.floor_time(dst_gap_ts, 15 * clock.MINUTE),
    )
    assert tuple(result_df.first()) == (
        -120,
        datetime(2025, 3, 9, 2, 20),
        datetime(2025, 3, 9, 2, 15),
    )


def test_pre_epoch_timestamps_round_down(spark):
    times_df = make_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59),)], "a timestamp_ntz"
    )
    result_df = times_df.select(
        clock.floor_time("a", clock.HOUR),
        clock.time_bucket("a", clock.HOUR),
        clock.month_start("a"),
    )
    assert tuple(result_df.first()) == (
        datetime(1969, 12, 31, 23),
        -1,
        date(1969, 12, 1),
    )
