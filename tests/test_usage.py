"""Test the as-of join of readings to loads over a longer history than the samples cover."""

import random
from datetime import date, datetime, timedelta

from spokemart.plans.usage import queries, sql
from tests.support import assert_matches_sql, write_tables


def test_as_of_join_handles_long_gaps_and_polls_after_latest_load(spark, tmp_path):
    rng, records, polls = random.Random(9), [], []
    for station_id, num_loads in (
        ("daily", 90),
        ("rare", 3),
        ("once", 1),
        ("never", 0),
    ):
        for day in rng.sample(range(100), num_loads):
            load_date = date(2026, 1, 1) + timedelta(day)
            records.append(
                (len(records), load_date, "n", station_id, f"name on day {day}")
            )
        for day in [-9000, *range(-10, 130), 9000]:
            timestamp = datetime(2026, 1, 1, rng.choice([0, 23])) + timedelta(day)
            polls.append((len(polls), "n", station_id, timestamp, timestamp, 1))
    data_dir = write_tables(tmp_path, station_records=records, station_polls=polls)
    assert_matches_sql(
        queries.polls_as_of_load(spark, data_dir), data_dir, sql.POLLS_AS_OF_LOAD
    )
