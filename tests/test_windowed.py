"""Window durations, directory templates and shard names; windowed files read back."""

from __future__ import annotations

import datetime as dt

import pytest
from tablecourier.sinks.windowed import parse_duration, shard_file_name, window_directory

from .helpers import rows

END = dt.datetime(2017, 1, 8, 10, 56, tzinfo=dt.timezone.utc)


def test_durations():
    assert parse_duration("2m") == 120 and parse_duration("30s") == 30 and parse_duration("2h") == 7200
    for bad in ("-2m", "0m", None, "5", "m"):
        with pytest.raises(ValueError):
            parse_duration(bad)


def test_directory_and_shard_names():
    assert window_directory("YYYY/MM/DD/HH:mm", END) == "2017/01/08/10:56"
    assert window_directory("YYYY/MM/DD/HH-mm", dt.datetime(2026, 2, 8, 0, 0, tzinfo=dt.timezone.utc)) \
        == "2026/02/08/00-00"
    assert shard_file_name("output", "-SSS-of-NNN", 1, 1, ".txt") == "output-001-of-001.txt"
    assert shard_file_name("slots", "-SSSSS-of-NNNNN", 0, 1, ".txt") == "slots-00000-of-00001.txt"
