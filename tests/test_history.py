"""Test SCD Type 2 histories and temporal joins against a sequential replay of the changes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import parse_timestamp, day, make_dataframe, product
from tests.compare import assert_same_rows
from tillflow.operators import history, intervals

CHANGE_SCHEMA = "key string, value int, effective timestamp_ntz, staged timestamp_ntz, is_delete boolean"
VERSION_SCHEMA = "key string, value int, start_at timestamp_ntz, end_at timestamp_ntz"


def hour(number: int) -> dt.datetime:
    return parse_timestamp("2024-01-01") + dt.timedelta(hours=number)


def random_changes(
    rng: random.Random, count: int, hours: int, values: int = 2
) -> list[tuple]:
    """Generate random change records, with about a third sharing one hot key."""
    keys = ["hot"] * 10 + [None, *map(str, range(19))]
    return [
        (
            rng.choice(keys),
            rng.choice([None, *range(values)]),
            hour(rng.randrange(hours)) if rng.random() < 0.95 else None,
            hour(staged_hour),
            rng.random() < 0.2,
        )
        for staged_hour in rng.sample(range(count), count)
    ]


def build_versions(events: list[tuple]) -> list[tuple]:
    """Build a version history by applying (time, key, value, is_delete) events in the given order."""
    closed_versions, open_versions = [], {}
    for time, key, value, is_delete in events:
        if key in open_versions and (is_delete or open_versions[key][0] != value):
            closed_versions.append((key, *open_versions.pop(key), time))
        if not is_delete:
            open_versions.setdefault(key, (value, time))
    return closed_versions + [
        (key, value, start, None) for key, (value, start) in open_versions.items()
    ]


def sort_by_staging_time(changes: list[tuple]) -> list[tuple]:
    valid_changes = (
        change for change in changes if change[0] is not None and change[2] is not None
    )
    return sorted(valid_changes, key=lambda change: change[3])


def reference_versions(changes: list[tuple]) -> list[tuple]:
    latest_changes = {
        (effective, key): (value, is_delete)
        for key, value, effective, _, is_delete in sort_by_staging_time(changes)
    }
    return build_versions(
        [
            (*time_and_key, *latest_changes[time_and_key])
            for time_and_key in sorted(latest_changes)
        ]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(), hours=st.sampled_from([2, 30, 100, 2000]))
def test_versions_match_replay_in_effective_order(spark, seed, hours):
    changes = random_changes(random.Random(seed), 500, hours)
    versions_df = history.versions(
        make_dataframe(spark, CHANGE_SCHEMA, changes),
        ["key"],
        ["value"],
        "effective",
        ["staged"],
    )
    assert_same_rows(versions_df, reference_versions(changes))


@pytest.mark.parametrize("hours", [2, 500])
def test_known_versions_match_replay_in_staging_order(spark, hours):
    changes = random_changes(random.Random(hours), 500, hours)
    latest_effective, events = {}, []
    for key, value, effective, staged, is_delete in sort_by_staging_time(changes):
        if effective >= latest_effective.get(key, effective):
            latest_effective[key] = effective
            events.append((staged, key, value, is_delete))
    known_versions_df = history.build_known_versions(
        make_dataframe(spark, CHANGE_SCHEMA, changes),
        ["key"],
        ["value"],
        "effective",
        "staged",
    )
    assert_same_rows(known_versions_df, build_versions(events))


@pytest.fixture(
    scope="module", params=[100, 1500], ids=["few versions", "a crowded key"]
)
def versions(request) -> list[tuple]:
    version_rows = reference_versions(
        random_changes(random.Random(7), request.param, hours=3000, values=50)
    )
    assert (
        sum(key == "hot" for key, *_ in version_rows)
        > intervals.SKEWED_KEY_VERSION_THRESHOLD
    ) == (request.param > 100)
    return version_rows


def test_join_as_of_returns_single_effective_version(spark, versions):
    rng = random.Random(1)
    boundary_rows = [(key, time) for key, _, *bounds in versions for time in bounds]
    rows = boundary_rows + [
        (rng.choice(["hot", "1", "absent", None]), hour(rng.randrange(-50, 3050)))
        for _ in range(300)
    ]

    def find_effective_version(key: str | None, time: dt.datetime | None) -> tuple:
        matches = [
            v[1:]
            for v in versions
            if time and v[0] == key and v[2] <= time < (v[3] or dt.datetime.max)
        ]
        return matches[0] if matches else (None, None, None)

    events_df = make_dataframe(spark, "key string, time timestamp_ntz", rows)
    joined_df = intervals.join_as_of(
        events_df, make_dataframe(spark, VERSION_SCHEMA, versions), ["key"], "time"
    )
    assert_same_rows(joined_df, [(*row, *find_effective_version(*row)) for row in rows])


def test_outlier_dates_do_not_skew_time_buckets(spark):
    starts = [
        parse_timestamp("0001-01-01"),
        *map(hour, range(0, 20_000, 2)),
        parse_timestamp("9999-01-01"),
    ]
    version_rows = [
        ("hot", index, *bounds)
        for index, bounds in enumerate(zip(starts, [*starts[1:], None]))
    ]
    versions_df = make_dataframe(
        spark,
        "key string, value int, start_at timestamp_ntz, end_at timestamp_ntz",
        version_rows,
    )
    buckets = intervals.TimeBuckets.of(versions_df, ["key"])
    assert (
        max(
            size
            for _, size in buckets.locate(versions_df, "start_at")
            .groupBy("_cell")
            .count()
            .collect()
        )
        < 200
    )
    assert all(level.filter("size(_cuts) >= 200").isEmpty() for level in buckets.levels)

    events_df = make_dataframe(
        spark,
        "key string, time timestamp_ntz",
        [("hot", hour(offset)) for offset in range(-2, 20_000)],
    )
    joined_df = intervals.join_as_of(events_df, versions_df, ["key"], "time").select(
        "time", "value"
    )
    assert_same_rows(
        joined_df, [(hour(offset), offset // 2 + 1) for offset in range(-2, 20_000)]
    )
    interval_df = make_dataframe(
        spark,
        "key string, start_at timestamp_ntz, end_at timestamp_ntz",
        [("hot", hour(1), hour(9000))],
    )
    assert_same_rows(
        intervals.join_overlapping(interval_df, versions_df, ["key"]).select("value"),
        zip(range(1, 4501)),
    )


def test_join_overlapping_returns_each_pair_once(spark, versions):
    left_rows = (
        reference_versions(random_changes(random.Random(8), 200, hours=3000))
        + versions[::3]
    )
    expected = []
    for key, left_value, start, end in left_rows:
        for _, value, version_start, version_end in (
            version for version in versions if version[0] == key
        ):
            overlap = max(start, version_start), min(
                filter(None, (end, version_end)), default=None
            )
            if overlap[1] is None or overlap[0] < overlap[1]:
                expected.append((key, left_value, *overlap, value))
    left_df = make_dataframe(spark, VERSION_SCHEMA, left_rows).withColumnRenamed(
        "value", "other"
    )
    assert_same_rows(
        intervals.join_overlapping(
            left_df, make_dataframe(spark, VERSION_SCHEMA, versions), ["key"]
        ),
        expected,
    )
