"""Measurements as numbers, their history, single lookups and UTC units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partcatalog.functions import times
from partcatalog.operators import search
from test_search_and_graph import tiny_catalog


def test_single_lookup_refuses_invalid_requests(spark):
    catalog = tiny_catalog(spark)
    for number, limit in ((None, 50), ("  ", 50), ("1", 0), ("1", 501)):
        with pytest.raises(ValueError):
            search.single_lookup(catalog, number, limit=limit)
    assert search.single_lookup(catalog, "no such part").count() == 0


def test_calendar_units_are_utc_in_every_session_zone(spark):
    at = F.timestamp_micros(F.lit(1_767_229_200_000_000 + 1))  # 2026-01-01 01:00:00.000001 UTC
    found = []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            hour, cutoff = F.unix_micros(times.utc_hour(at)), F.unix_micros(times.utc_instant("2026-01-01 01:00:00"))
            found.append(tuple(spark.range(1).select(hour, times.utc_day(at), times.utc_month(at), cutoff).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    new_year = dt.date(2026, 1, 1)
    assert found == [(1_767_229_200_000_000, new_year, new_year, 1_767_229_200_000_000)] * 2
