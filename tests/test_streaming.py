"""Streaming jobs stopped and restarted on the same checkpoint give exactly
the batch result: nothing lost, nothing repeated."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import normalized
from partcatalog.plans import lookups as lk
from partcatalog.plans.catalog import published_catalog
from partcatalog.plans.catalog_queries import catalog_tables
from partcatalog.sources import tables
from partcatalog.streaming import jobs as st


def write_in_order(df, order_col, folder, pieces):
    """Split a table into ``pieces`` files in ``order_col`` order, named so
    that file order is arrival order."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for p in range(1, pieces + 1):
        ranked.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(f"{folder}/staging-{p:03d}")
    return [f"{folder}/staging-{p:03d}" for p in range(1, pieces + 1)]


def deliver(staging, inbox, index):
    """Move one staged piece into the inbox as a single new Parquet file."""
    os.makedirs(inbox, exist_ok=True)
    name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, name), os.path.join(inbox, f"arrival-{index:03d}.parquet"))


def test_stream_lookups_resume_without_loss_or_repeats(spark, small_dir, scratch):
    lookups = spark.read.parquet(os.path.join(small_dir, "part_lookups.parquet"))
    # a retried lookup arriving again later: an exact copy of a row
    retried = lookups.orderBy("received_at").limit(3)
    staged = write_in_order(lookups.unionByName(retried), "received_at", scratch, 4)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    catalog = catalog_tables(spark, small_dir)
    for i, piece in enumerate(staged):
        deliver(piece, inbox, i)
        if i in (1, 3):  # stop after the second and the fourth arrival, then restart
            query = st.run_lookups(spark, inbox, catalog, out, f"{out}/_checkpoint", "part", max_files_per_trigger=1)
            query.awaitTermination()
    answers = st.read_answers(spark, out, "part")
    expected = lk.exact_part_lookup(spark, small_dir)
    assert normalized(answers.collect(), expected.columns) == normalized(expected.collect(), expected.columns)


def test_hourly_volume_counts_late_rows_once(spark, small_dir, scratch):
    lookups = spark.read.parquet(os.path.join(small_dir, "part_lookups.parquet"))
    staged = write_in_order(lookups.unionByName(lookups.limit(5)), "received_at", scratch, 3)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    for i, piece in enumerate(staged):
        deliver(piece, inbox, i)
        st.run_lookup_volume(spark, inbox, out, f"{out}/_checkpoint").awaitTermination()
    got = st._latest_snapshot(spark, f"{out}/table", st.VOLUME_SCHEMA)
    assert got.agg(F.sum("lookup_count")).first()[0] == lookups.select("lookup_id").distinct().count()


def test_lookup_that_arrives_days_late_is_answered_once(spark, small_dir, scratch):
    lookups = spark.read.parquet(os.path.join(small_dir, "part_lookups.parquet")).dropDuplicates(["lookup_id"])
    newest_first = lookups.withColumn("_order", -F.unix_micros("received_at"))
    staged = write_in_order(newest_first.unionByName(newest_first.limit(4)), "_order", scratch, 3)
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    for i, piece in enumerate(staged):
        deliver(piece, inbox, i)
        st.run_lookup_volume(spark, inbox, out, f"{out}/_checkpoint").awaitTermination()
    got = st._latest_snapshot(spark, f"{out}/table", st.VOLUME_SCHEMA)
    assert got.agg(F.sum("lookup_count")).first()[0] == lookups.count()


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    feedback = spark.read.parquet(os.path.join(small_dir, "match_feedback.parquet"))
    feedback.repartition(3).write.parquet(f"{scratch}/match_feedback.parquet")
    got, expected = (st.stream_feedback_daily(spark, d) for d in (scratch, small_dir))
    assert normalized(got.collect(), got.columns) == normalized(expected.collect(), got.columns)


def test_answer_latency_takes_late_lookups_and_answers(spark, scratch):
    """Two arrivals, with a restart in between; rows are made up."""
    lookups, answers, out = f"{scratch}/lookups", f"{scratch}/answers", f"{scratch}/latency"
    at = dt.datetime(2026, 5, 1, 10, tzinfo=dt.timezone.utc)

    def after(seconds: float) -> dt.datetime:
        return at + dt.timedelta(seconds=seconds)

    def arrive(asked: list[tuple], answered: list[tuple]) -> list[tuple]:
        spark.createDataFrame(asked, "lookup_id bigint, requested_at timestamp").write.mode("append").parquet(lookups)
        spark.createDataFrame(answered, "lookup_id bigint, answered_at timestamp").write.mode("append").parquet(answers)
        st._drain(st.run_answer_latency(spark, lookups, answers, out, f"{out}/_checkpoint"))
        table = st._latest_snapshot(spark, f"{out}/table", st.LATENCY_SCHEMA)
        return [tuple(r)[1:] for r in table.orderBy("hour_start").collect()]

    # Lookup 3 is asked in the next hour; the answer to 4 comes before the lookup.
    first = arrive([(1, at), (1, at), (2, at), (3, after(3600))], [(1, after(5)), (1, after(90)), (4, after(2.5)), (9, at)])
    assert first == [(2, 1, 5.0, 5.0, 5.0), (1, 0, None, None, None)]
    second = arrive([(4, after(0.5)), (1, at)], [(1, after(3)), (2, after(10))])
    assert second == [(3, 3, 5.0, 10.0, 10.0), (1, 0, None, None, None)]


def test_a_batch_reads_only_the_listings_it_asks_for(spark, small_dir, scratch):
    """Listings of many files, of which a few lookups open one or two."""
    from partcatalog.sources.part_listings import read_listings, write_listings

    store = published_catalog(spark, small_dir)
    whole = store.listings()
    assert whole.count() == store.read("pricebook_items").count()
    parted = spark.newSession()
    parted.conf.set("spark.sql.shuffle.partitions", "12")
    parted.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = f"{scratch}/listings"
    write_listings(parted.read.parquet(*whole.inputFiles()), folder)
    all_files = read_listings(spark, [folder]).inputFiles()
    assert len(all_files) > 6
    numbers = [r[0] for r in whole.select("part_number_normalized").distinct().orderBy("part_number_normalized").collect()]
    for asked in (numbers[:1], numbers[-1:], numbers[5:7], ["no such number"]):
        keys = spark.createDataFrame([(k,) for k in [*asked, None]], "k string")
        read = read_listings(spark, [folder], keys)
        assert len(read.inputFiles()) <= 3
        expected = whole.where(F.col("part_number_normalized").isin(asked))
        assert read.where(F.col("part_number_normalized").isin(asked)).count() == expected.count()


def test_rejected_lookups_are_written_with_their_reasons(spark, small_dir, scratch):
    lk.exact_part_lookup(spark, small_dir, rejects_dir=f"{scratch}/part").count()
    lk.assembly_number_lookup(spark, small_dir, rejects_dir=f"{scratch}/assembly").count()
    intake = lk.lookup_request_intake(spark, small_dir, quarantine_dir=f"{scratch}/quarantine")
    refused = intake.where("status != 'accepted'")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == refused.count() > 0
    for kind in ("part", "assembly"):
        written = spark.read.parquet(f"{scratch}/{kind}")
        expected = refused.where(F.col("kind") == kind)
        assert sorted((r.lookup_id, r.reason) for r in written.collect()) == sorted((r.lookup_id, r.status) for r in expected.collect())
        assert written.count() > 0
