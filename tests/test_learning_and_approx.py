"""Learned models meet their quality bar on held-out rows, approximate
statistics stay within their error bounds, and file sinks round-trip."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from partcatalog.plans import analytics as an
from partcatalog.plans import lookups as lk
from partcatalog.plans import records as rc
from partcatalog.sources import files as file_io


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs (ties count half)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_acceptance_model_auc(spark, medium_dir):
    scored = an.feedback_acceptance_model(spark, medium_dir)
    labels = spark.read.parquet(os.path.join(medium_dir, "match_feedback.parquet")).select("feedback_id", "accepted")
    rows = scored.join(labels, "feedback_id").collect()
    assert rows and all(0.0 <= r.acceptance_probability <= 1.0 for r in rows)
    assert auc([(r.acceptance_probability, r.accepted) for r in rows]) >= 0.65


def test_tool_family_classifier_accuracy(spark, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    predicted = an.tool_family_classifier(spark, source)
    truth = spark.read.parquet(os.path.join(source, "golden_lines.parquet")).select("golden_id", "expected_tool_family")
    rows = predicted.join(truth, "golden_id").collect()
    assert len(rows) >= 20
    assert sum(r.predicted_family == r.expected_tool_family for r in rows) / len(rows) >= 0.9


def test_approx_distinct_within_five_percent(spark, medium_dir):
    estimates = {r.product_family: r.distinct_parts_estimate for r in an.approx_distinct_parts_per_family(spark, medium_dir).collect()}
    records = rc.item_records(spark, medium_dir).where(F.col("is_valid_candidate") == "true")
    files = spark.read.parquet(os.path.join(medium_dir, "workbook_files.parquet"))
    from partcatalog.sources.tables import latest_deliveries
    from partcatalog.functions.text import key_form

    fam = latest_deliveries(files).where(F.col("product_family").isNotNull()).select(
        F.col("file_name").alias("source_workbook"), key_form(F.col("product_family")).alias("f"))
    exact = {r.f: r.n for r in records.join(fam, "source_workbook").groupBy("f")
             .agg(F.count_distinct("part_number_normalized").alias("n")).collect()}
    assert set(estimates) == set(exact)
    assert all(abs(estimates[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_heavy_hitters_bounds(spark, medium_dir):
    accepted = lk.intake(spark, medium_dir).where(F.col("status") == "accepted")
    n = accepted.count()
    exact = {r.query_key: r["count"] for r in accepted.groupBy("query_key").count().collect()}
    got = {r.query_key: r.lookup_count_estimate for r in an.approx_popular_queries(spark, medium_dir).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * n)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.01 * exact[k] for k, v in got.items())


def test_delay_quantiles_rank_error(spark, medium_dir):
    got = {r.quantile: r.delay_seconds for r in an.approx_lookup_delay_quantiles(spark, medium_dir).collect()}
    lookups = spark.read.parquet(os.path.join(medium_dir, "part_lookups.parquet")).dropDuplicates(["lookup_id"])
    delays = sorted(
        (r.received_at - r.requested_at).total_seconds() for r in lookups.select("received_at", "requested_at").collect()
    )
    n = len(delays)
    for q, value in got.items():
        lo = min(max(int((q - 0.001) * n), 1), n)
        hi = min(max(-int(-(q + 0.001) * n // 1), 1), n)
        assert delays[lo - 1] - 1e-6 <= value <= delays[hi - 1] + 1e-6


def test_fingerprints_match_hashlib(spark, scratch):
    folder = os.path.join(scratch, "inbox", "ja")
    os.makedirs(folder)
    content = b"made-up workbook bytes"
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(content)
    expected = spark.createDataFrame([(1, "a.xlsx", "inbox/ja"), (2, "gone.xlsx", "inbox/ja")],
                                     "file_id long, file_name string, folder string")
    got = {r.file_name: r.sha256 for r in file_io.fingerprint_files(spark, expected, scratch).collect()}
    assert got == {"a.xlsx": hashlib.sha256(content).hexdigest(), "gone.xlsx": None}
