"""Structured Streaming jobs: lookups answered as they arrive, hourly lookup
volume, daily feedback and incremental workbook ingestion.

Every job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes each micro-batch with an
idempotent overwrite keyed by the batch id.  What a batch needs to know about
the past it reads from the batches before it, so a stopped job restarted on
the same checkpoint resumes where it stopped without losing or repeating
rows.  ``run_*`` functions start a query; the registered jobs drain the
source with ``availableNow`` and return the final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partcatalog import layout
from partcatalog.functions.times import MICROS_PER_HOUR, utc_day, utc_hour
from partcatalog.operators import records as rec
from partcatalog.operators import search, sheets
from partcatalog.plans.catalog import published_catalog
from partcatalog.session import new_work_path
from partcatalog.sources import tables


def read_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``folder``, read as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _arrivals_path(source_dir: str, name: str) -> str:
    """Where a source table can be read as a stream.  A pattern matches both
    a table that is one file and one that is a folder of files."""
    return f"{tables.table_path(source_dir, name)[:-1]}[t]"


def _start(
    df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str, available_now: bool, name: str
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id:012d}"


def _read_batches(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    """What all batches, or those before batch ``before``, wrote under ``out``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(f"{schema}, batch_id bigint").option("basePath", out).parquet(out)
    return (written if before is None else written.where(F.col("batch_id") < before)).drop("batch_id")


def _latest_snapshot(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    """The output of the highest batch id (below ``before``) written under ``out``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    names = [s.getPath().getName() for s in fs.listStatus(path) if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    done = [n for n in names if n.startswith("batch_id=") and (before is None or int(n.removeprefix("batch_id=")) < before)]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/{max(done)}")


LOOKUP_SCHEMA = (
    "lookup_id bigint, request_id bigint, line_no int, lookup_kind string, query_text string, include_invalid boolean, "
    "active_only boolean, result_limit int, requested_at timestamp, received_at timestamp, received_day date"
)


def _first_arrivals(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The lookups of a micro-batch that no earlier batch held, stored under
    ``<out>/arrived`` by the UTC day they were received.

    Copies of a lookup share their ``received_at``, so a batch is compared
    only with the same days of earlier batches, however late it comes.
    """
    spark = batch.sparkSession
    arrived = f"{out}/arrived"
    rows = batch.dropDuplicates(["lookup_id"]).withColumn("received_day", utc_day("received_at"))
    days = [r.received_day for r in rows.select("received_day").distinct().collect()]
    known = _read_batches(spark, arrived, LOOKUP_SCHEMA, before=batch_id).where(F.col("received_day").isin(days))
    # Joined by the key that the copies were dropped by, so lookups move once for both.
    fresh = rows.join(known.select("lookup_id"), "lookup_id", "left_anti")
    path = _batch_path(arrived, batch_id)
    fresh.repartition("received_day").write.mode("overwrite").partitionBy("received_day").parquet(path)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(path).drop("received_day")


# -- hourly lookup volume ------------------------------------------------------------
VOLUME_SCHEMA = "hour_start timestamp, kind string, lookup_count bigint, late_count bigint"


def lookup_volume(lookups: DataFrame) -> DataFrame:
    """Lookups per UTC hour of request and kind, and how many of them were
    received more than an hour after the request."""
    kind = F.lower(F.trim(F.col("lookup_kind")))
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(MICROS_PER_HOUR)
    return lookups.groupBy(
        utc_hour("requested_at").alias("hour_start"),
        F.when(kind.isin("part", "assembly"), kind).otherwise(F.lit("unknown")).alias("kind"),
    ).agg(F.count(F.lit(1)).alias("lookup_count"), F.count_if(late).alias("late_count"))


def run_lookup_volume(
    spark: SparkSession, folder: str, out: str, checkpoint: str, *,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Maintain the hourly volume table at ``<out>/table``.  Each batch adds
    its new lookups to the table of the batch before it, which is small (hours
    x kinds), so hours already emitted are updated when late rows arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = lookup_volume(_first_arrivals(batch, batch_id, out))
        before = _latest_snapshot(batch.sparkSession, f"{out}/table", VOLUME_SCHEMA, before=batch_id)
        total = before.unionByName(new).groupBy("hour_start", "kind").agg(
            F.sum("lookup_count").alias("lookup_count"), F.sum("late_count").alias("late_count")
        )
        total.write.mode("overwrite").parquet(_batch_path(f"{out}/table", batch_id))

    stream = read_arrivals(spark, folder, max_files_per_trigger)
    return _start(stream, checkpoint, handle, "append", available_now, f"lookup_volume_{id(out)}")


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_lookup_volume_hourly(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Hourly lookup volume per kind, maintained from the lookup stream."""
    out = out or new_work_path(spark, "lookup-volume")
    _drain(run_lookup_volume(spark, _arrivals_path(source_dir, "part_lookups"), out, f"{out}/_checkpoint"))
    return _latest_snapshot(spark, f"{out}/table", VOLUME_SCHEMA)


# -- daily feedback ---------------------------------------------------------------------
FEEDBACK_SCHEMA = (
    "feedback_day date, feedback_count bigint, labeled_count bigint, accepted_count bigint, acceptance_rate double"
)


def feedback_daily(stream: DataFrame) -> DataFrame:
    return (
        stream.groupBy(utc_day("feedback_at").alias("feedback_day"))
        .agg(
            F.count(F.lit(1)).alias("feedback_count"),
            F.count_if(F.col("accepted").isNotNull()).alias("labeled_count"),
            F.count_if(F.col("accepted")).alias("accepted_count"),
        )
        .withColumn(
            "acceptance_rate",
            F.when(F.col("labeled_count") > 0, F.col("accepted_count") / F.col("labeled_count")).cast("double"),
        )
    )


def run_feedback_daily(
    spark: SparkSession, folder: str, out: str, checkpoint: str, *,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = read_arrivals(spark, folder, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(feedback_daily(stream), checkpoint, handle, "complete", available_now, f"feedback_daily_{id(out)}")


def stream_feedback_daily(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Daily feedback volume and acceptance, maintained from the feedback stream."""
    out = out or new_work_path(spark, "feedback-daily")
    _drain(run_feedback_daily(spark, _arrivals_path(source_dir, "match_feedback"), f"{out}/table", f"{out}/_checkpoint"))
    return _latest_snapshot(spark, f"{out}/table", FEEDBACK_SCHEMA)


# -- answer latency -----------------------------------------------------------------------
LATENCY_SCHEMA = (
    "hour_start timestamp, lookup_count bigint, answered_count bigint, mean_latency_seconds double, "
    "max_latency_seconds double, p95_latency_seconds double"
)
TIMED_SCHEMA = "lookup_id bigint, requested_at timestamp, answered_at timestamp, request_day date"


def answer_latency(timed: DataFrame) -> DataFrame:
    """Per UTC hour of request: lookups, answered lookups and the mean, largest
    and 95th-percentile latency of the answered ones.  ``timed`` has one row
    per lookup.  The percentile comes from running counts of distinct
    latencies, which spill to disk however busy an hour is."""
    micros = F.unix_micros("answered_at") - F.unix_micros("requested_at")
    hourly = timed.select(utc_hour("requested_at").alias("hour_start"), micros.alias("micros"))
    totals = hourly.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("lookup_count"), F.count("micros").alias("answered_count"),
        (F.avg("micros") / 1e6).alias("mean_latency_seconds"), (F.max("micros") / 1e6).alias("max_latency_seconds"),
    )
    up_to = Window.partitionBy("hour_start").orderBy("micros")
    covered = hourly.where("micros IS NOT NULL").groupBy("hour_start", "micros").count().withColumn(
        "covered", F.sum("count").over(up_to)
    )
    p95 = covered.join(totals.select("hour_start", "answered_count"), "hour_start").where(
        "covered * 100 >= answered_count * 95"
    ).groupBy("hour_start").agg((F.min("micros") / 1e6).alias("p95_latency_seconds"))
    return totals.join(p95, "hour_start", "left")


def run_answer_latency(
    spark: SparkSession, lookups_folder: str, answers_folder: str, out: str, checkpoint: str, *,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Maintain the hourly latency table at ``<out>/table`` from the streams of
    lookups and of answers, whichever of the two comes first.

    The stream's state holds the request time and earliest answer of every
    lookup, for an answer may come at any time; on a cluster use the RocksDB
    state store.  A batch stores the lookups that it changed by day of request
    and computes the hours of those days again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out}/timed", batch_id)
        changed = batch.where("requested_at IS NOT NULL").withColumn("request_day", utc_day("requested_at"))
        changed.repartition("request_day").write.mode("overwrite").partitionBy("request_day").parquet(path)
        days = [r.request_day for r in spark.read.schema(TIMED_SCHEMA).parquet(path).select("request_day").distinct().collect()]
        timed = _read_batches(spark, f"{out}/timed", TIMED_SCHEMA, before=batch_id + 1).where(F.col("request_day").isin(days))
        latest = timed.groupBy("lookup_id").agg(
            F.min("requested_at").alias("requested_at"), F.min("answered_at").alias("answered_at")
        )
        before = _latest_snapshot(spark, f"{out}/table", LATENCY_SCHEMA, before=batch_id)
        table = before.where(~utc_day("hour_start").isin(days)).unionByName(answer_latency(latest))
        table.write.mode("overwrite").parquet(_batch_path(f"{out}/table", batch_id))

    never = F.lit(None).cast("timestamp")
    asked = read_arrivals(spark, lookups_folder, max_files_per_trigger).select(
        "lookup_id", "requested_at", never.alias("answered_at")
    )
    answers = read_arrivals(spark, answers_folder, max_files_per_trigger).select(
        "lookup_id", never.alias("requested_at"), "answered_at"
    )
    times = asked.unionByName(answers).groupBy("lookup_id").agg(
        F.min("requested_at").alias("requested_at"), F.min("answered_at").alias("answered_at")
    )
    return _start(times, checkpoint, handle, "update", available_now, f"answer_latency_{id(out)}")


def lookup_latency_by_hour(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Hourly answer latency, maintained from the lookup and answer streams."""
    out = out or new_work_path(spark, "answer-latency")
    _drain(run_answer_latency(
        spark, _arrivals_path(source_dir, "part_lookups"), _arrivals_path(source_dir, "lookup_answers"), out, f"{out}/_checkpoint"
    ))
    return _latest_snapshot(spark, f"{out}/table", LATENCY_SCHEMA)


# -- lookups answered as they arrive ------------------------------------------------------
def run_lookups(
    spark: SparkSession, folder: str, catalog: dict[str, DataFrame], out: str, checkpoint: str, kind: str, *,
    listings: Callable[[DataFrame], DataFrame] | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Answer lookups of ``kind`` ('part' or 'assembly') as they arrive.

    Each lookup is answered once, however often and however late its row
    arrives: a micro-batch is validated, answered against the ``catalog``
    tables and appended to ``<out>/answers``; rejected lookups go to
    ``<out>/quarantine``.  With ``listings``, which gives the sorted listings of
    some part numbers, a batch of part lookups reads only what it asks for.
    """

    def answer(accepted: DataFrame) -> DataFrame:
        if kind == "assembly":
            return search.assembly_lookup(catalog, accepted)
        if listings is None:
            return search.exact_lookup(catalog, accepted)
        return search.listed_lookup(listings(accepted.select("query_key")), catalog["pricebook_versions"], accepted)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = search.lookup_intake(_first_arrivals(batch, batch_id, out)).where(F.col("kind") == kind)
        accepted = checked.where(F.col("status") == "accepted")
        answer(accepted).write.mode("overwrite").parquet(_batch_path(f"{out}/answers", batch_id))
        checked.where(F.col("status") != "accepted").select(*search.INTAKE_COLUMNS).write.mode("overwrite").parquet(
            _batch_path(f"{out}/quarantine", batch_id)
        )

    stream = read_arrivals(spark, folder, max_files_per_trigger)
    return _start(stream, checkpoint, handle, "append", available_now, f"lookups_{kind}_{id(out)}")


def _answers_schema(kind: str) -> str:
    cols = "lookup_id bigint, result_rank int, pricebook_item_id bigint, part_id bigint, part_number string, " \
        "part_number_normalized string, description string, logan_part_number string, logan_description string, " \
        "complete_assembly_number string, is_valid_candidate boolean, product_family string, version_name string, " \
        "section_number string, sheet_number string, section_title string, source_workbook string, " \
        "source_sheet string, source_row_number int, search_text_preview string"
    if kind == "assembly":
        cols += ", matched_assembly_number_normalized string, assembly_match_rank int"
    return cols


def read_answers(spark: SparkSession, out: str, kind: str) -> DataFrame:
    return _read_batches(spark, f"{out}/answers", _answers_schema(kind))


def _stream_lookups(spark: SparkSession, source_dir: str, kind: str, out: str | None) -> DataFrame:
    out = out or new_work_path(spark, f"stream-{kind}-lookups")
    folder = _arrivals_path(source_dir, "part_lookups")
    store = published_catalog(spark, source_dir)
    _drain(run_lookups(spark, folder, store.tables(), out, f"{out}/_checkpoint", kind, listings=store.listings))
    return read_answers(spark, out, kind)


def stream_exact_lookups(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Part-number lookups answered continuously from the lookup stream."""
    return _stream_lookups(spark, source_dir, "part", out)


def stream_assembly_lookups(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Assembly-number lookups answered continuously from the lookup stream."""
    return _stream_lookups(spark, source_dir, "assembly", out)


# -- incremental workbook ingestion -----------------------------------------------------------
DELIVERY_SCHEMA = "source_workbook string, delivered_at timestamp, delivered_file_id bigint, pricebook_version string"


INGESTED_SCHEMA = ", ".join(f"{c} string" for c in layout.RECORD_COLUMNS) + ", physical_row int, delivered_file_id bigint"


def run_ingest(
    spark: SparkSession, folder: str, sheet_rows: DataFrame, out: str, checkpoint: str, *,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Ingest workbook deliveries as they arrive.

    Each micro-batch takes the latest delivery per file name, keeps only
    those newer than what earlier batches ingested, builds their item records
    from ``sheet_rows`` and appends them to ``<out>/records``.  Readers take
    the records of a file's latest delivery (``read_ingested``), so a resent
    file replaces its earlier records instead of adding to them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = tables.latest_deliveries(batch).select(
            F.col("file_name").alias("source_workbook"),
            "delivered_at",
            F.col("file_id").alias("delivered_file_id"),
            F.col("version_code").alias("pricebook_version"),
        )
        newest = _latest_ingested(batch.sparkSession, out, before=batch_id)
        fresh = latest.join(newest, "source_workbook", "left").where(
            F.col("s").isNull() | (F.struct("delivered_at", "delivered_file_id") > F.col("s"))
        ).drop("s")
        path = _batch_path(f"{out}/deliveries", batch_id)
        fresh.write.mode("overwrite").parquet(path)
        fresh = batch.sparkSession.read.schema(DELIVERY_SCHEMA).parquet(path)
        grid = sheet_rows.join(fresh.select("source_workbook"), "source_workbook", "left_semi")
        _, rows = sheets.read_data_sheets(grid)
        records = rec.build_records(rows, fresh.select("source_workbook", "pricebook_version")).join(
            fresh.select("source_workbook", "delivered_file_id"), "source_workbook", "inner"
        )
        records.select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(_batch_path(f"{out}/records", batch_id))

    stream = read_arrivals(spark, folder, max_files_per_trigger)
    return _start(stream, checkpoint, handle, "append", available_now, f"ingest_{id(out)}")


INGESTED_COLUMNS = layout.RECORD_COLUMNS + ["physical_row", "delivered_file_id"]


def _latest_ingested(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """``(source_workbook, s)``: time and file id of each workbook's latest delivery."""
    seen = _read_batches(spark, f"{out}/deliveries", DELIVERY_SCHEMA, before)
    return seen.groupBy("source_workbook").agg(F.max(F.struct("delivered_at", "delivered_file_id")).alias("s"))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The records of every ingested workbook's latest delivery."""
    records = _read_batches(spark, f"{out}/records", INGESTED_SCHEMA)
    latest = _latest_ingested(spark, out).select("source_workbook", F.col("s.delivered_file_id").alias("delivered_file_id"))
    return records.join(latest, ["source_workbook", "delivered_file_id"], "left_semi").select(*INGESTED_COLUMNS)


def ingest_deliveries_incremental(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Item records of every delivered workbook, ingested delivery by
    delivery from the workbook_files stream."""
    out = out or new_work_path(spark, "ingest")
    grid = tables.sheet_rows(spark, source_dir, layout.DATA_SHEET)
    _drain(run_ingest(spark, _arrivals_path(source_dir, "workbook_files"), grid, out, f"{out}/_checkpoint"))
    return read_ingested(spark, out)
