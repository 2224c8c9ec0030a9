"""Security reports, on events made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from trailsync.plans.security import users_of_shared_sessions

START = datetime(2026, 1, 1)
SCHEMA = "sessionid string, event_timestamp timestamp_ntz, os_username string, userhost string"


def test_sessions_passed_on_and_sessions_shared(spark):
    at = lambda n: START + timedelta(minutes=n)
    events = [
        ("one owner", at(0), "Ann", "pc"), ("one owner", at(1), "ann ", "PC"), ("one owner", at(2), None, ""),
        ("passed on", at(0), "ann", "pc"), ("passed on", at(3), "ann", "pc"), ("passed on", at(4), "bob", "pc"), ("passed on", at(4), "bob", None),
        ("shared", at(0), "ann", "a"), ("shared", at(2), "bob", "a"), ("shared", at(5), "ann", "a"), ("shared", at(9), "eve", "a"),
        ("same time", at(1), "ann", "a"), ("same time", at(1), "ann", "b"),
        (None, at(0), "ann", "a"), (None, at(0), "bob", "a"), ("untimed", at(0), "ann", "a"), ("untimed", None, "bob", "a"),
    ]
    df = spark.createDataFrame(events * 2, SCHEMA)
    user, host = "os_username", "userhost"
    assert sorted(map(tuple, users_of_shared_sessions(df).collect())) == [
        ("passed on", user, "ann", at(0), at(3), 2, True),
        ("passed on", user, "bob", at(4), at(4), 2, True),
        ("same time", host, "a", at(1), at(1), 2, False),
        ("same time", host, "b", at(1), at(1), 2, False),
        ("shared", user, "ann", at(0), at(5), 3, False),
        ("shared", user, "bob", at(2), at(2), 3, False),
        ("shared", user, "eve", at(9), at(9), 3, True),
    ]
    assert users_of_shared_sessions(df.where("false")).collect() == []
