import random
from datetime import timedelta
from itertools import groupby

from starmart.operators.history import build_attribute_history
from tests.support import assert_rows_equal, create_df, parse_utc


def generate_expected_versions(rows, key):
    min_value_by_ts = {}
    for _, ts, value in sorted(
        row for row in rows if row[0] == key and None not in row
    ):
        min_value_by_ts.setdefault(ts, value)
    changes = [
        next(run)
        for _, run in groupby(min_value_by_ts.items(), key=lambda item: item[1])
    ]
    end_times = [ts for ts, _ in changes[1:]] + [None]
    for version, ((valid_from, value), valid_to) in enumerate(
        zip(changes, end_times), 1
    ):
        yield key, version, value, valid_from, valid_to


def test_versions_are_contiguous_within_and_across_days(spark):
    rng = random.Random(11)
    start = parse_utc("2021-01-01 00:00:00")
    rows = [
        (
            rng.choice([None, *range(20)]),
            start + timedelta(hours=rng.randrange(0, 24 * 12, 4)),
            rng.choice(["a"] * 12 + ["A", "b", "b", "", None]),
        )
        for _ in range(900)
    ] + [(1, None, "a")]
    events_df = create_df(spark, "key int, at timestamp, value string", rows)
    expected = [
        version
        for key in range(20)
        for version in generate_expected_versions(rows, key)
    ]
    assert_rows_equal(
        build_attribute_history(events_df, "key", "at", "value"), expected
    )
