"""Test time-based operators against plain Python on random logins, with settings the queries do not use."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from sparksieve.operators.sessions import extend_sessions
from sparksieve.operators.throttling import throttle_arrivals
from sparksieve.operators.timeline import count_rolling_accounts, find_account_switches
from sparksieve.schemas import LOGIN
from sparksieve.streaming.sessions import ALL_SESSIONS
from tests.support.plain import EPOCH
from tests.support.tables import assert_same_rows, executed_plan, create_df


def random_logins(step, max_steps, count=600):
    """Generate logins at multiples of ``step`` around the Unix epoch, so ties and exact boundaries are common."""
    rng = random.Random(11)
    return [
        (
            rng.randrange(25),
            rng.choice("aab"),
            EPOCH + step * rng.randint(-max_steps, max_steps),
        )
        for _ in range(count)
    ]


def group_sorted_logins_by_ip(logins):
    logins_by_ip = defaultdict(list)
    for person_id, ip, time in sorted(logins, key=lambda login: (login[2], login[0])):
        logins_by_ip[ip].append((time, person_id))
    return logins_by_ip.items()


@pytest.mark.parametrize("days", [1, 7, 32])
def test_rolling_windows_span_calendar_block_boundaries(spark, days):
    logins = random_logins(timedelta(hours=12), 200)
    expected = []
    for ip, events in group_sorted_logins_by_ip(logins):
        for day in {time.date() for time, _ in events}:
            login_ages = [
                ((day - time.date()).days, person_id) for time, person_id in events
            ]
            counts = [
                len({person_id for age, person_id in login_ages if 0 <= age < window})
                for window in (1, days)
            ]
            expected.append((ip, day, *counts))
    assert_same_rows(
        count_rolling_accounts(create_df(spark, logins, LOGIN), days),
        [row for row in expected if row[-1] > 1],
    )


@pytest.mark.parametrize("seconds", [0, 1, 7])
def test_account_switches_span_time_bucket_boundaries(spark, seconds):
    logins = random_logins(timedelta(seconds=1), 500)
    max_gap = timedelta(seconds=seconds)
    expected = [
        (ip, time, person_id, previous_id, previous_time)
        for ip, events in group_sorted_logins_by_ip(set(logins))
        for (previous_time, previous_id), (time, person_id) in pairwise(events)
        if person_id != previous_id and time - previous_time <= max_gap
    ]
    assert_same_rows(
        find_account_switches(create_df(spark, logins, LOGIN), max_gap), expected
    )


def test_account_switches_use_single_shuffle(spark):
    logins_df = create_df(spark, random_logins(timedelta(seconds=1), 500), LOGIN)
    assert executed_plan(find_account_switches(logins_df)).count("Exchange") == 1


def test_account_switches_ignore_duplicate_and_incomplete_logins(spark):
    before = EPOCH - timedelta(seconds=1)
    after = EPOCH + timedelta(seconds=1)
    complete = [
        (1, "a", before),
        (2, "a", after),
        (3, "a", after),
        (1, "", EPOCH),
        (2, "", EPOCH),
    ]
    incomplete = [
        (None, "a", EPOCH),
        (4, "a", None),
        (4, None, EPOCH),
        (5, None, EPOCH),
    ]
    expected = [
        ("a", after, 2, 1, before),
        ("a", after, 3, 2, after),
        ("", EPOCH, 2, 1, EPOCH),
    ]
    assert_same_rows(
        find_account_switches(create_df(spark, (complete + incomplete) * 3, LOGIN)),
        expected,
    )
    assert_same_rows(find_account_switches(create_df(spark, [], LOGIN)), [])


@pytest.mark.parametrize("seconds", [1, 4])
def test_session_ends_only_when_inactivity_exceeds_gap(spark, seconds):
    logins = random_logins(timedelta(seconds=1), 500)
    gap = timedelta(seconds=seconds)
    expected = []
    for ip, events in group_sorted_logins_by_ip(logins):
        boundaries = [
            index
            for index in range(1, len(events))
            if events[index][0] - events[index - 1][0] > gap
        ]
        for start, end in pairwise([0, *boundaries, len(events)]):
            times, person_ids = zip(*events[start:end])
            expected.append(
                (ip, times[0], times[-1], len(times), min(person_ids), max(person_ids))
            )
    assert_same_rows(
        extend_sessions(
            create_df(spark, [], ALL_SESSIONS.schema),
            create_df(spark, logins, LOGIN),
            gap,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_folded", "steps"), [(0, 50), (300, 50), (1000, 50), (16, 400)]
)
def test_prior_emission_throttles_both_hot_and_regular_keys(spark, max_folded, steps):
    period = timedelta(seconds=30)
    prior_emissions = {b"a": EPOCH - timedelta(seconds=steps + 20)}
    logins = random_logins(timedelta(seconds=1), steps)
    arrivals = [(ip.encode(), time, seq) for seq, (_, ip, time) in enumerate(logins)]
    last_emitted_at = dict(prior_emissions)
    expected = []
    for digest, time, seq in sorted(arrivals):
        if digest not in last_emitted_at or time - last_emitted_at[digest] >= period:
            last_emitted_at[digest] = time
            expected.append((digest, time, seq))
    emitted_df = throttle_arrivals(
        create_df(spark, arrivals, "digest binary, arrived_at timestamp, msg_seq long"),
        create_df(
            spark, prior_emissions.items(), "digest binary, arrived_at timestamp"
        ),
        period,
        max_folded,
    )
    assert_same_rows(emitted_df, expected)
