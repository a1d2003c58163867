"""Compare running aggregates and lag/lead values with plain Python, with and without hot key splitting."""

from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.sequence import (
    next_value,
    position,
    previous,
    running_max,
    running_sum,
    scan,
    with_next_time,
)
from lastleg.settings import HOT_KEY_ROWS
from tests.builders import at, make_df
from tests.compare import assert_same_rows

HOT_KEYS = pytest.mark.parametrize(
    "hot", [(), ("a", None), None], ids=["none hot", "some hot", "all hot"]
)


def make_hot_keys(spark, values):
    if values is None:
        return HotKeys("key", every_key=True)
    return HotKeys.find(
        make_df(spark, [(value,) for value in values] * 99, "key string"), "key"
    )


@HOT_KEYS
def test_scan_computes_measures_over_all_rows_of_each_key(spark, configure, hot):
    configure(HOT_KEY_ROWS.key, 7)
    rng = Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), i, rng.choice([None, -3, 1, 8]))
        for i in range(120)
    ]
    result = scan(
        make_df(spark, rng.sample(rows, len(rows)), "key string, place int, value int"),
        ["key"],
        ["place"],
        make_hot_keys(spark, hot),
        number=position(),
        total=running_sum(col("value")),
        greatest=running_max(col("value")),
        before=previous("value"),
        after=next_value("value"),
    )
    expected = []
    for key in ("a", "b", None):
        key_rows = [row for row in rows if row[0] == key]
        padded = [None, *(value for _, _, value in key_rows), None]
        for row_number, row in enumerate(key_rows, start=1):
            non_null_values = [
                value for value in padded[: row_number + 1] if value is not None
            ]
            running_aggs = (
                (sum(non_null_values), max(non_null_values))
                if non_null_values
                else (None, None)
            )
            expected.append(
                (
                    *row,
                    row_number,
                    *running_aggs,
                    padded[row_number - 1],
                    padded[row_number + 1],
                )
            )
    assert_same_rows(result.collect(), expected)


def test_scan_splits_duplicate_rows_across_partitions(spark, configure):
    configure(HOT_KEY_ROWS.key, 50)
    duplicates_df = spark.range(2000).selectExpr("'a' AS key", "0 AS place")
    numbered_df = scan(
        duplicates_df,
        ["key"],
        ["place"],
        make_hot_keys(spark, ["a"]),
        number=position(),
    )
    result = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result["number"]) == list(range(1, 2001))
    assert result["task"].value_counts().max() < 100


@HOT_KEYS
def test_with_next_time_matches_forward_asof_join(spark, configure, hot):
    configure(HOT_KEY_ROWS.key, 7)
    rng = Random(1)
    left_rows, right_rows = (
        [(rng.choice("aab"), at(rng.randrange(40))) for _ in range(40)]
        for _ in range(2)
    )
    result = with_next_time(
        make_df(spark, left_rows, "key string, start timestamp_ntz"),
        "start",
        make_df(spark, right_rows, "key string, mark timestamp_ntz"),
        "mark",
        ["key"],
        make_hot_keys(spark, hot),
    )
    expected = [
        (
            key,
            start,
            min(
                (
                    ts
                    for right_key, ts in right_rows
                    if right_key == key and ts >= start
                ),
                default=None,
            ),
        )
        for key, start in left_rows
    ]
    assert_same_rows(result.collect(), expected)
