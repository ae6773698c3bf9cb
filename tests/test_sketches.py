"""Test sketch estimates against exact results, using enough rows to force approximation."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from sirenlake.plans import sketches
from tests.support import (
    BASE_TIME,
    make_call,
    format_call_time,
    make_message,
    rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def visits():
    """Return (month, house number) for 120,000 calls: one hot key, about 100 frequent keys and a long tail."""
    rng = Random(1)
    months = ("2021-12", "2022-01", "2022-02")

    def sample_house_number():
        return rng.choice((0, int(rng.expovariate(1 / 150)), rng.randrange(200_000)))

    return [(rng.choice(months), sample_house_number()) for _ in range(120_000)]


@pytest.fixture(scope="module")
def inputs(visits, tmp_path_factory):
    calls = [
        make_call(
            str(n),
            address=f"{house_number} Mill St" if n % 2 else f" {house_number}  MILL st",
            calltime=call_time,
        )
        for n, (month, house_number) in enumerate(visits)
        for call_time in [f"{month[5:]}/01/{month[:4]} 01:00:00 AM"]
    ]
    return write_inputs(
        tmp_path_factory.mktemp("sketches"),
        calls=[*calls, make_call("X", address=None)],
    )


def test_distinct_address_estimates_are_within_five_percent(spark, inputs, visits):
    house_numbers_by_period = defaultdict(list)
    for month, house_number in visits:
        for period in (month, month[:4], "all"):
            house_numbers_by_period[period].append(house_number)
    expected = [
        (period, len(house_numbers), pytest.approx(len(set(house_numbers)), rel=0.05))
        for period, house_numbers in sorted(house_numbers_by_period.items())
    ]
    assert rows(sketches.approx_distinct_addresses(spark, inputs)) == expected


def test_heavy_hitters_include_all_frequent_addresses_and_exclude_rare_ones(
    spark, inputs, visits
):
    expected_total = len(visits)
    exact_counts = Counter(f"{house_number} MILL ST" for _, house_number in visits)
    heavy_hitters = rows(sketches.approx_heavy_addresses(spark, inputs))
    assert {
        address for address, n in exact_counts.items() if n >= expected_total / 1000
    } <= {address for address, _, _ in heavy_hitters}
    for address, estimate, total_calls in heavy_hitters:
        assert (
            abs(estimate - exact_counts[address])
            <= expected_total / 2000
            <= exact_counts[address]
        )
        assert total_calls == expected_total


def test_delay_quantiles_are_observed_values_within_rank_error(spark, tmp_path):
    delays = sorted(Random(2).sample(range(-1000, 500_000), 60_000))
    feed = [
        make_message(
            n,
            None,
            0.01,
            calltime=format_call_time(BASE_TIME - timedelta(seconds=delay)),
        )
        for n, delay in enumerate(delays)
    ]
    inputs = write_inputs(
        tmp_path, call_feed=[*feed, *feed[:9000], make_message(-1, "A", 0, calltime="")]
    )
    ((day, n, *quantiles, max_delay),) = rows(
        sketches.approx_feed_delay_quantiles(spark, inputs)
    )
    assert (day, n, max_delay) == (BASE_TIME.date(), len(delays), delays[-1])
    for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        assert abs(delays.index(delay) + 1 - probability * n) <= 0.005 * n + 1
