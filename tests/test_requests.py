"""What past requests say about the catalog, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from partcatalog.operators import requests
from partcatalog.operators.search import assembly_matches
from partcatalog.plans import lookups


def day(month: int, n: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, n)


@pytest.fixture(scope="module")
def catalog(spark):
    versions = [
        (1, "Jars", "J1", False, day(1)), (2, " jars ", "J2", False, day(3)), (3, "JARS", "J3", True, day(3)), (4, "Seals", "S1", True, day(2)),
    ]
    parts = [(1, "ab-12", "AB-12", False), (2, "AB-13", "AB-13", False), (3, "N/A", "N/A", True), (4, "Ö1", "Ö1", False), (5, "B", "B", False)]
    items = [(1, 1, 1, True), (2, 1, 1, True), (3, 2, 1, True), (4, 3, 2, True), (5, 4, 1, True), (6, 4, 1, False), (7, 4, 3, True)]
    return {
        "pricebook_versions": spark.createDataFrame(
            versions, "pricebook_version_id bigint, product_family string, version_code string, is_active boolean, created_at timestamp"
        ),
        "parts": spark.createDataFrame(parts, "part_id bigint, part_number string, part_number_normalized string, is_placeholder boolean"),
        "pricebook_items": spark.createDataFrame(
            items, "pricebook_item_id bigint, pricebook_version_id bigint, part_id bigint, is_valid_candidate boolean"
        ),
    }


def test_editions_in_force(spark, catalog):
    asked = [(1, "AB-12", day(1)), (2, "AB-12", day(2, 10)), (3, "AB-12", day(5)), (4, "AB-13", day(3)), (5, "AB-12", dt.datetime(2025, 1, 1)), (6, "no", day(5))]
    found = requests.listed_in_force(catalog, spark.createDataFrame(asked, "lookup_id bigint, query_key string, requested_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "jars", "J1", 2, False),
        (2, "jars", "J1", 2, False), (2, "seals", "S1", 1, True),
        (3, "seals", "S1", 1, True),  # J3 took the place of J2 at once
        (4, "jars", "J3", 1, True),
    ]


def test_typing_slips(spark, catalog):
    typed = ["AB-12", "AB-112", "AB12", "AB-1", "AB-22", "BA-12", "A-B12", "AB-21", "XAB-12", "Ö", "1Ö", "N/B", "", "AB", "BA-21", "C"]
    found = requests.spelling_suggestions(catalog, spark.createDataFrame(list(enumerate(typed)), "lookup_id bigint, query_key string"))
    slips: dict[str, set] = {}
    for r in found.collect():
        slips.setdefault(typed[r.lookup_id], set()).add((r.part_number, r.slip))
        assert r.active_item_count == {"ab-12": 1, "AB-13": 1}.get(r.part_number, 0)
    assert slips == {
        "AB-12": {("AB-13", "replaced")}, "AB-112": {("ab-12", "added")}, "AB12": {("ab-12", "dropped")},
        "AB-1": {("ab-12", "dropped"), ("AB-13", "dropped")}, "AB-22": {("ab-12", "replaced")}, "BA-12": {("ab-12", "swapped")},
        "A-B12": {("ab-12", "swapped")}, "AB-21": {("ab-12", "swapped")}, "XAB-12": {("ab-12", "added")}, "Ö": {("Ö1", "dropped"), ("B", "replaced")},
        "1Ö": {("Ö1", "swapped")}, "": {("B", "dropped")}, "AB": {("B", "added")}, "C": {("B", "replaced")},
    }


def test_accepted_alternates(spark, catalog):
    lookups = spark.createDataFrame([(1, "AB-12"), (2, "AB-12"), (3, "N/A"), (4, "none")], "lookup_id bigint, query_key string")
    shown = [
        (1, "ab - 13", True, "u1", day(2)), (2, "AB-13", True, "U1", day(4)), (2, "AB-13", False, "u2", day(5)), (1, "AB-13", None, "u3", day(6)),
        (1, "ab-12", True, "u1", day(2)), (1, "N/A", True, "u1", day(2)), (3, "AB-13", True, "u1", day(2)), (4, "AB-13", True, "u1", day(2)),
        (1, "B", False, "u1", day(2)), (9, "B", True, "u1", day(2)),
    ]
    feedback = spark.createDataFrame(shown, "lookup_id bigint, part_number string, accepted boolean, user_code string, feedback_at timestamp")
    assert list(map(tuple, requests.accepted_alternates(catalog, lookups, feedback).collect())) == [(1, 2, 2, 1, 2, day(4))]


def test_assembly_matches_equal_the_nested_loop(spark):
    """Numbers that share common windows, and queries of common and rare ones."""
    keys = [f"CA1000{i}" for i in range(30)] + ["47264", "CA47264", "47264005", "10001", "1000", "AAAAA", "1"]
    queries = ["1000", "10001", "47264", "7264", "000", "AAAA", "AAAAAA", "1", "00012", "9999", "CA10", "100029"]

    def rank(k: str, q: str) -> int | None:
        return 0 if k == q else 1 if k == "CA" + q else 2 if len(q) >= 4 and q in k else None

    found = assembly_matches(spark.createDataFrame([(k,) for k in keys], "k string"), spark.createDataFrame([(q,) for q in queries], "q string"))
    expected = {(k, q): rank(k, q) for k in keys for q in queries if rank(k, q) is not None}
    assert {(r.k, r.q): r["rank"] for r in found.collect()} == expected


def test_reports_on_answers_check_each_lookup_once(spark, small_dir):
    for report in (lookups.lookup_no_hit_report, lookups.request_coverage):
        assert not [file for file in report(spark, small_dir).inputFiles() if "part_lookups" in file]
