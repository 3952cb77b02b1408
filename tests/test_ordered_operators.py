"""Test operators partitioned by time slice or range against plain Python reference results."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, timestamp_seconds
from ratelab.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from ratelab.operators import daily, joins, ordering, series_checks
from tests.building import (
    at,
    closes,
    day,
    epoch,
    make_df,
    observations,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.scans import measure_peak_memory

RATES_SCHEMA = "currency string, timestamp timestamp, rate double, seq bigint"


@pytest.fixture(scope="module")
def quotes():
    """Return sorted quotes with long constant runs, spikes and gaps, many at day boundaries."""
    rng, rows = random.Random(11), []
    for currency, gap_hours in (("BUSY", 1), ("QUIET", 9), ("", 30)):
        hour, rate = -40, 1.0
        for _ in range(150):
            hour += rng.choice([1, 1, 2, 3, gap_hours, 2 * gap_hours])
            rate = rng.choice([rate] * 6 + [1.0, 1.05, 2.0])
            rows.append((currency, at(hours=hour), rate, len(rows)))
    return sorted([*rows, ("SINGLE", at(), 1.0, len(rows))])


def group_by_currency(quotes):
    return [list(rows) for _, rows in itertools.groupby(quotes, key=lambda row: row[0])]


@pytest.mark.parametrize(
    "slice_seconds", [SECONDS_PER_HOUR, 7 * SECONDS_PER_HOUR, SECONDS_PER_DAY]
)
def test_find_spikes_matches_reference(spark, quotes, slice_seconds):
    expected = []
    for rows in group_by_currency(quotes):
        rates = [row[2] for row in rows]
        for prev_rate, (currency, timestamp, rate, seq), next_rate in zip(
            rates, rows[1:], rates[2:]
        ):
            if rate > 1.1 * max(prev_rate, next_rate):
                expected.append(
                    (currency, timestamp, seq, rate, prev_rate, next_rate, "up")
                )
            elif 1.1 * rate < min(prev_rate, next_rate):
                expected.append(
                    (currency, timestamp, seq, rate, prev_rate, next_rate, "down")
                )
    spikes_df = series_checks.find_spikes(
        make_df(spark, quotes, RATES_SCHEMA), slice_seconds=slice_seconds
    )
    assert collect_sorted_rows(spikes_df) == expected != []


@pytest.mark.parametrize("least_seconds", [5 * SECONDS_PER_HOUR, SECONDS_PER_DAY])
def test_find_stale_runs_matches_reference(spark, quotes, least_seconds):
    expected = []
    for rows in group_by_currency(quotes):
        for rate, run in itertools.groupby(rows, key=lambda row: row[2]):
            run = list(run)
            (currency, start_time, *_), end_time = run[0], run[-1][1]
            if (end_time - start_time).total_seconds() >= least_seconds:
                expected.append(
                    (
                        currency,
                        start_time,
                        end_time,
                        len(run),
                        rate,
                        run[-1] == rows[-1],
                    )
                )
    stale_runs_df = series_checks.find_stale_runs(
        make_df(spark, quotes, RATES_SCHEMA), least_seconds
    )
    assert collect_sorted_rows(stale_runs_df) == expected != []


def test_find_stale_runs_handles_all_rate_change_patterns(spark):
    quotes, expected = [], []
    for rates in itertools.product([1.0, 2.0], repeat=10):
        currency = "".join(str(int(rate)) for rate in rates)
        rows = [
            (currency, at(hours=6 * (n + 3)), rate, n) for n, rate in enumerate(rates)
        ]
        quotes += rows
        for rate, run in itertools.groupby(rows, key=lambda row: row[2]):
            run = list(run)
            if len(run) > 4:
                expected.append(
                    (
                        currency,
                        run[0][1],
                        run[-1][1],
                        len(run),
                        rate,
                        run[-1] == rows[-1],
                    )
                )
    assert (
        collect_sorted_rows(
            series_checks.find_stale_runs(make_df(spark, quotes, RATES_SCHEMA))
        )
        == expected
        != []
    )


def test_find_stale_runs_memory_does_not_grow_with_rate_changes(spark):
    def measure_memory(rate_col):
        rates_df = spark.range(0, 3 * SECONDS_PER_DAY, numPartitions=1).select(
            lit("BUSY").alias("currency"),
            timestamp_seconds("id").alias("timestamp"),
            rate_col.cast("double").alias("rate"),
        )
        return measure_peak_memory(
            spark, series_checks.find_stale_runs(rates_df).collect
        )

    assert (
        0
        < measure_memory(col("id") + 1)
        < 1.1 * measure_memory(floor(col("id") / SECONDS_PER_HOUR) + 1)
    )


def test_gaps_match_reference(spark, quotes):
    expected = [
        (
            prev_row[0],
            prev_row[1],
            next_row[1],
            gap_seconds,
            gap_seconds // SECONDS_PER_HOUR - 1,
        )
        for rows in group_by_currency(quotes)
        for prev_row, next_row in itertools.pairwise(rows)
        if (gap_seconds := int((next_row[1] - prev_row[1]).total_seconds()))
        >= 2 * SECONDS_PER_HOUR
    ]
    assert (
        collect_sorted_rows(series_checks.gaps(make_df(spark, quotes, RATES_SCHEMA)))
        == expected
        != []
    )


@pytest.mark.parametrize("slice_seconds", [SECONDS_PER_HOUR, SECONDS_PER_DAY])
def test_as_of_join_matches_reference(spark, quotes, slice_seconds):
    currencies = ["BUSY", "QUIET", "SINGLE", "UNKNOWN"]
    probes = [
        (currency, at(hours=hours))
        for currency in currencies
        for hours in range(-60, 3000, 12)
    ] * 2
    expected = []
    for currency, timestamp in probes:
        prior_quotes = [
            (t, rate) for c, t, rate, _ in quotes if c == currency and t <= timestamp
        ]
        expected.append((currency, timestamp, *max(prior_quotes, default=(None, None))))
    null_key_probes = [(None, at()), ("BUSY", None)]
    probes_df = make_df(
        spark, probes + null_key_probes, "currency string, asked timestamp"
    )
    joined_df = joins.join_as_of(
        probes_df, make_df(spark, quotes, RATES_SCHEMA), "asked", slice_seconds
    )
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_as_of_join_salts_skewed_probes(
    spark, quotes, nothing_broadcast, many_partitions
):
    skewed_df = spark.range(0, 6000, numPartitions=12).select(
        lit("BUSY").alias("currency"),
        timestamp_seconds(epoch(2) + col("id") % 2 * col("id") * 13).alias("asked"),
    )
    rates_df = make_df(spark, quotes, RATES_SCHEMA)
    salted_df = joins.join_as_of(skewed_df, rates_df, "asked", probes_per_salt=100)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        joins.join_as_of(skewed_df, rates_df, "asked")
    )
    assert salted_df.count() == 6000
    partition_counts_df = salted_df.groupBy(spark_partition_id()).count()
    assert all(count < 2000 for _, count in collect_sorted_rows(partition_counts_df))


def test_slice_duration_shrinks_with_more_shuffle_partitions(spark):
    assert ordering.get_slice_seconds(spark) == SECONDS_PER_DAY
    large_session = spark.newSession()
    large_session.conf.set(
        "spark.sql.shuffle.partitions", 24 * ordering.MAX_TASKS_FOR_DAILY_SLICES
    )
    assert ordering.get_slice_seconds(large_session) == SECONDS_PER_HOUR


def test_range_partitioned_operators_handle_skewed_key(spark, many_partitions):
    rng = random.Random(2)
    keys = ["HOT" if n % 10 else f"K{n % 70}" for n in range(800)]
    rows = [(key, n, rng.choice([None, n % 97])) for n, key in enumerate(keys)]
    df = make_df(spark, rows, "key string, n int, value int")
    expected_maxima, expected_neighbours = [], []
    for group in group_by_currency(sorted(rows, key=lambda row: row[:2])):
        padded = [None, *(n for _, n, _ in group), None]
        for index, (key, n, _) in enumerate(group):
            preceding_values = [
                value for *_, value in group[:index] if value is not None
            ]
            expected_maxima.append((key, n, max(preceding_values, default=None)))
            expected_neighbours.append(
                (key, n, index + 1, padded[index], padded[index + 2])
            )

    preceding_max_df = ordering.with_preceding_max(
        df, ["key"], ["n"], col("value"), "top"
    )
    assert collect_sorted_rows(preceding_max_df, "key", "n", "top") == expected_maxima
    neighbours_df = ordering.with_neighbours(df, ["key"], ["n"])
    assert (
        collect_sorted_rows(
            neighbours_df, "key", "n", "position", "previous.n", "next.n"
        )
        == expected_neighbours
    )


def test_small_lookup_uses_broadcast_join(spark):
    lookup_df = make_df(spark, [("HOT", 1)], "key string, value int")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(lookup_df.select("key"), lookup_df, ["key"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_spreads_hot_key_across_partitions(
    spark, nothing_broadcast, many_partitions, how
):
    keys = [None, "UNKNOWN", *(f"K{n}" for n in range(2000))]
    hot_key_df = spark.range(0, 3000, numPartitions=40).select(lit("HOT"), lit(0))
    skewed_df = make_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, n int"
    ).union(hot_key_df)
    lookup_df = make_df(
        spark, [("HOT", 1), ("K7", 2), ("UNUSED", 3)], "key string, value int"
    )
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = (
        joined_df.filter("key = 'HOT'").groupBy(spark_partition_id()).count()
    )
    assert all(count < 1000 for _, count in collect_sorted_rows(partition_counts_df))


def test_retracted_close_falls_back_to_previous_valid_rate(spark):
    rows = [
        ("EUR", 0.90, at(0, hours=1), 5),
        ("EUR", 0.91, at(0, hours=2), 1),
        ("EUR", None, at(0, hours=2), 2),
        ("EUR", -1.0, at(0, hours=3), 3),
        ("EUR", 0.0, at(1, hours=1), -(2**63)),
        ("EUR", 0.93, at(1, hours=1), -7),
        ("EUR", 0.92, at(1, hours=1, seconds=-1e-6), 2**63 - 1),
        ("EUR", float("nan"), at(2), 6),
    ]
    expected_df = closes(spark, {"EUR": [(0, 0.90), (1, 0.93)]})
    assert collect_sorted_rows(
        daily.closes(observations(spark, rows))
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(daily.closes(observations(spark, rows[:1]))) == [
        ("EUR", day(0), 0.90)
    ]
