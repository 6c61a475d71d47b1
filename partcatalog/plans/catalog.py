"""Catalog load jobs: validate item records per workbook, split them into the
seven catalog tables, audit the staged tables and publish them together.

``load_catalog`` fills an empty catalog; ``append_versions`` adds newly
delivered workbooks to an existing one.  ``published_catalog`` builds the
catalog for a source folder once per session and hands the published store
to every job that reads the catalog.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partcatalog import layout
from partcatalog.functions.text import clean_text
from partcatalog.operators import audits
from partcatalog.operators import records as rec
from partcatalog.operators import tables as tb
from partcatalog.plans.records import item_records
from partcatalog.session import checkpoint_dir, new_work_path
from partcatalog.sources import files as file_io
from partcatalog.sources import tables
from partcatalog.sources.catalog_store import CATALOG_SCHEMAS, LISTINGS, LOAD_REPORTS, CatalogStore, init_catalog
from partcatalog.sources.part_listings import write_listings

_log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    "source_workbook",
    "version_code",
    "status",
    "record_count",
    "valid_count",
    "invalid_count",
    "duplicate_valid_count",
    "section_count",
    "part_count",
    "attribute_count",
    "index_count",
]
REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if i < 3 else T.LongType(), True) for i, c in enumerate(REPORT_COLUMNS)]
)


class LoadRefused(RuntimeError):
    """The target catalog already holds rows, or the staged tables failed an audit."""


def _storable(loads: DataFrame) -> Column:
    """Whether a load's version attributes are given and fit their columns."""
    rules = audits.COLUMN_RULES["pricebook_versions"]
    columns = {"product_family": "product_family", "version_code": "version_code", "version_name": "version_name",
               "source_workbook": "source_workbook_name"}
    fits = [(clean_text(c) != "") & (F.length(c) <= rules[stored][1]) for c, stored in columns.items()]
    return reduce(and_, fits)


def plan_loads(
    records: DataFrame, latest: DataFrame, fingerprints: DataFrame, existing_versions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Per workbook with a version code: its version attributes, verdict and
    record counts, also for one without records.  Returns ``(report, loads)``;
    ``loads`` carries what a version row needs.

    ``latest`` holds the latest delivery of every workbook and ``fingerprints``
    the ``sha256`` of files by ``file_id``.  A workbook is refused if it has no
    Data sheet, has bad records, lacks a version attribute or has one that is too
    long, or if the catalog or an accepted workbook that was delivered earlier
    has its version code.
    """
    loads = (
        latest.where(clean_text("version_code") != "")
        .join(fingerprints.select("file_id", F.col("sha256").alias("source_file_hash")), "file_id", "left")
        .withColumnsRenamed({"file_name": "source_workbook", "delivered_at": "created_at"})
        .select("source_workbook", "product_family", "version_code", "version_name", "created_at", "source_file_hash", "has_data_sheet")
    )
    invalid = rec.validate_records(records.drop("physical_row")).select("source_workbook", F.lit(True).alias("invalid")).distinct()
    # One row per workbook, so records need not be shuffled to meet them.
    counts = tb.load_counts(records.join(F.broadcast(loads.select("source_workbook")), "source_workbook", "left_semi"))
    judged = loads.join(invalid, "source_workbook", "left").join(counts, "source_workbook", "left").withColumn(
        "fit",
        _storable(loads) & F.col("invalid").isNull() & (F.col("record_count").isNotNull() | F.coalesce("has_data_sheet", F.lit(False))),
    )
    if existing_versions is not None:
        known = existing_versions.select("version_code", F.lit(True).alias("known")).distinct()
        judged = judged.join(known, "version_code", "left").withColumn("fit", F.col("fit") & F.col("known").isNull())
    order = F.when(F.col("fit"), F.struct("created_at", "source_workbook"))
    first = judged.groupBy("version_code").agg(F.min(order)["source_workbook"].alias("first"))
    accepted = F.col("fit") & (F.col("first") == F.col("source_workbook"))
    report = judged.join(first, "version_code").withColumn(
        "status", F.when(accepted, F.lit(layout.STATUS_SUCCESS)).otherwise(F.lit(layout.STATUS_REFUSED))
    )
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in REPORT_COLUMNS[3:]]
    return report.select(*REPORT_COLUMNS[:3], *figures), loads.drop("has_data_sheet")


def require_empty_target(store: CatalogStore) -> DataFrame:
    """Row counts of the seven loaded tables that already hold rows."""
    return audits.table_row_counts(store.tables()).where(F.col("row_count") > 0)


def _max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def _write_tables(
    store: CatalogStore,
    txn: str,
    work: str,
    records: DataFrame,
    accepted: DataFrame,
    report: DataFrame,
    started_at: dt.datetime,
    load_time: dt.datetime | None,
    existing: dict[str, DataFrame] | None,
    key: str,
) -> dict[str, str]:
    """Build and stage the seven tables for the accepted loads.  ``key`` is
    the column of ``records`` and ``accepted`` that tells loads apart."""
    spark = store.spark
    offsets = {"version": 0, "section": 0, "part": 0, "item": 0, "attribute": 0, "index": 0}
    old_versions = None
    old_parts = None
    if existing is not None:
        old_versions = existing["pricebook_versions"]
        old_parts = existing["parts"]
        offsets = {
            "version": _max_id(old_versions, "pricebook_version_id"),
            "section": _max_id(existing["pricebook_sections"], "section_id"),
            "part": _max_id(old_parts, "part_id"),
            "item": _max_id(existing["pricebook_items"], "pricebook_item_id"),
            "attribute": _max_id(existing["item_attributes"], "item_attribute_id"),
            "index": _max_id(existing["item_search_index"], "item_search_index_id"),
        }

    new_versions = tb.build_versions(accepted, offsets["version"])
    all_versions = new_versions if old_versions is None else old_versions.unionByName(new_versions)
    versions_path = store.stage(txn, "pricebook_versions", tb.mark_active(all_versions).coalesce(1))
    versions = spark.read.parquet(versions_path)

    version_ids = accepted.select(key, "version_code").join(
        versions.select("pricebook_version_id", "version_code"), "version_code"
    )
    # One row per load, so the records of refused loads are left out before any shuffle.
    loaded = records.join(F.broadcast(version_ids.drop("version_code")), key, "inner")
    recs = tb.part_key(tb.section_values(tb.with_source_order(loaded)))

    sections_path = store.stage(txn, "pricebook_sections", tb.build_sections(recs, offsets["section"]))
    new_parts_path = store.stage(txn, "parts", tb.build_parts(recs, old_parts, offsets["part"]))
    parts = spark.read.parquet(new_parts_path)
    if old_parts is not None:
        parts = old_parts.unionByName(parts)
    items_wide = tb.build_items(recs, spark.read.parquet(sections_path), parts, offsets["item"])
    items_wide.write.parquet(f"{work}/items")
    items_wide = spark.read.parquet(f"{work}/items")
    items_path = store.stage(txn, "pricebook_items", items_wide)
    attributes_path = store.stage(txn, "item_attributes", tb.build_item_attributes(items_wide, offsets["attribute"]))
    index_path = store.stage(txn, "item_search_index", tb.build_search_index(items_wide, "v1", offsets["index"]))
    counts = report.where(F.col("status") == layout.STATUS_SUCCESS)
    new_only = versions.join(accepted.select("version_code"), "version_code", "left_semi")
    runs_path = store.stage(txn, "ingestion_runs", tb.build_runs(new_only, counts, started_at, load_time or _now()).coalesce(1))
    write_listings(tb.listed_items(items_wide, versions), f"{txn}/{LISTINGS}")
    return {
        "pricebook_versions": versions_path,
        "pricebook_sections": sections_path,
        "parts": new_parts_path,
        "pricebook_items": items_path,
        "item_attributes": attributes_path,
        "item_search_index": index_path,
        "ingestion_runs": runs_path,
        LISTINGS: f"{txn}/{LISTINGS}",
    }


def _open_empty(spark: SparkSession, root: str) -> CatalogStore:
    """The catalog at ``root``; refused when a loaded table already has rows."""
    store = CatalogStore(spark, root)
    if store.version() > 0:
        nonempty = require_empty_target(store).collect()
        if nonempty:
            names = ", ".join(f"{r.table_name} ({r.row_count} rows)" for r in nonempty)
            raise LoadRefused(f"target catalog is not empty: {names}")
    return store


def as_dry_run(report: DataFrame) -> DataFrame:
    """A load report for a run that writes nothing."""
    succeeds = F.col("status") == layout.STATUS_SUCCESS
    return report.withColumn("status", F.when(succeeds, F.lit(layout.STATUS_DRY_RUN)).otherwise(F.col("status")))


# Given the stored records and the catalog's versions (None for an empty
# catalog), a plan returns the load report and the version attributes of loads.
LoadPlan = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def publish_loads(
    spark: SparkSession,
    root: str,
    records: DataFrame,
    plan: LoadPlan,
    *,
    key: str = "source_workbook",
    load_time: dt.datetime | None = None,
    append: bool = False,
) -> str:
    """Load records into the catalog at ``root`` and return the path of the
    load report (JSON).

    The loads that ``plan`` reports as successful fill the seven tables, which
    are staged, audited and published at once together with the report.
    ``key`` is the column that tells loads apart.
    """
    if not append:
        _open_empty(spark, root)
    started, started_at = time.time(), load_time or _now()
    store = init_catalog(spark, root)
    start_version = store.version()
    work = new_work_path(spark, "load")
    txn = store.new_transaction()
    try:
        # Records feed every table: materialize them once for the whole load,
        # with the section keys that several tables and counts need.
        keyed = tb.section_values(records).withColumn("record_id", F.monotonically_increasing_id())
        keyed.write.parquet(f"{work}/records")
        records = spark.read.parquet(f"{work}/records")
        _log.info("load %s: records materialized (%.1fs)", root, time.time() - started)
        existing = store.tables() if append else None
        report, loads = plan(records, existing and existing["pricebook_versions"])
        report.write.parquet(f"{work}/report")
        report = spark.read.parquet(f"{work}/report")
        successful = report.where(F.col("status") == layout.STATUS_SUCCESS).select(key)
        loads.join(successful, key, "left_semi").write.parquet(f"{work}/accepted")
        accepted = spark.read.parquet(f"{work}/accepted")
        _log.info("load %s: report computed (%.1fs)", root, time.time() - started)
        staged = _write_tables(store, txn, work, records, accepted, report, started_at, load_time, existing, key)
        _log.info("load %s: tables staged (%.1fs)", root, time.time() - started)
        current = store.manifest()
        tables_now = {name: list(paths) for name, paths in current.items()}
        for name, path in staged.items():
            if name == "pricebook_versions":
                tables_now[name] = [path]
            else:
                tables_now[name] = tables_now.get(name, []) + [path]
        added = {name: store.read(name, [path]) for name, path in staged.items() if name in CATALOG_SCHEMAS}
        # The table of versions is staged whole, as older ones may turn inactive.
        before = {name: store.read(name, [] if name == "pricebook_versions" else current[name]) for name in CATALOG_SCHEMAS}
        problems = audits.audit_added(added, before)
        _log.info("load %s: audited staged tables (%.1fs)", root, time.time() - started)
        if problems:
            raise LoadRefused("staged catalog failed its audits: " + "; ".join(problems))
        report_path = f"{txn}/load_report"
        file_io.write_report(report, report_path)
        tables_now[LOAD_REPORTS] = [*current.get(LOAD_REPORTS, []), report_path]
    except BaseException:
        store.discard(txn)
        raise
    finally:
        store.discard(work)
    # The last step: nothing that may fail comes after it, and published data
    # is never taken back.
    store.publish(tables_now, start_version)
    return report_path


def _run_load(
    spark: SparkSession,
    source_dir: str,
    root: str,
    *,
    dry_run: bool,
    load_time: dt.datetime | None,
    files_root: str | None,
    workbooks: DataFrame | None,
    append: bool,
) -> DataFrame:
    records = item_records(spark, source_dir)
    if workbooks is not None:
        records = records.join(workbooks, "source_workbook", "left_semi")
    latest = tables.latest_deliveries(tables.workbook_files(spark, source_dir))
    if workbooks is not None:
        latest = latest.join(workbooks.withColumnRenamed("source_workbook", "file_name"), "file_name", "left_semi")
    if files_root is None:
        fingerprints = file_io.fingerprint_contents(latest, tables.workbook_contents(spark, source_dir))
    else:
        fingerprints = file_io.fingerprint_files(spark, latest, files_root)

    def plan(stored: DataFrame, versions: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        return plan_loads(stored, latest, fingerprints, versions)

    if dry_run:
        _open_empty(spark, root)
        return as_dry_run(plan(records, None)[0])
    report_path = publish_loads(spark, root, records, plan, load_time=load_time, append=append)
    return spark.read.schema(REPORT_SCHEMA).json(report_path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def load_catalog_into(
    spark: SparkSession,
    source_dir: str,
    root: str,
    *,
    dry_run: bool = False,
    load_time: dt.datetime | None = None,
    files_root: str | None = None,
    workbooks: DataFrame | None = None,
) -> DataFrame:
    """Load every workbook's records as one catalog version into the empty
    catalog at ``root``, all or nothing.

    Refuses the job when a loaded table already has rows.  A workbook that
    ``plan_loads`` refuses writes nothing; one without records is a version without items.  The
    seven tables are staged, audited for unique keys, foreign keys and row
    rules, then published at once together with the load report (JSON).  A dry run computes the report and writes nothing.
    ``workbooks`` (a ``source_workbook`` column) restricts the load to those
    workbooks.  Returns the load report, one row per workbook with a version
    code.
    """
    return _run_load(
        spark, source_dir, root, dry_run=dry_run, load_time=load_time, files_root=files_root,
        workbooks=workbooks, append=False,
    )


def append_versions(
    spark: SparkSession,
    source_dir: str,
    root: str,
    workbooks: DataFrame,
    *,
    load_time: dt.datetime | None = None,
    files_root: str | None = None,
) -> DataFrame:
    """Append the given workbooks (``source_workbook`` column) to the catalog
    at ``root`` as new versions: new ids exceed all old ones, parts are added
    only for new normalized numbers, and ``is_active`` is recomputed per
    family.  Validation, audits and the single publish are as for a load."""
    return _run_load(
        spark, source_dir, root, dry_run=False, load_time=load_time, files_root=files_root,
        workbooks=workbooks, append=True,
    )


# -- the catalog a source folder yields, built once per session -------------------
_CODE_DIGEST: list[str] = []


def _code_digest() -> str:
    """Digest of this package's source, so a catalog built by other code is
    never reused."""
    if not _CODE_DIGEST:
        import hashlib

        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha256()
        for folder, _, names in sorted(os.walk(package)):
            for name in sorted(n for n in names if n.endswith(".py")):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, package).encode())
                with open(path, "rb") as f:
                    digest.update(f.read())
        _CODE_DIGEST.append(digest.hexdigest())
    return _CODE_DIGEST[0]


def _source_key(spark: SparkSession, source_dir: str) -> str:
    """Identity of the inputs of a load: the source tables' paths, sizes and
    modification times, plus the code digest."""
    import hashlib

    jvm = spark._jvm
    parts = [_code_digest()]
    for name in ("sheet_rows", "workbook_files", "workbook_contents"):
        if not tables.has_table(spark, source_dir, name):
            continue
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(source_dir, name))
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def _shared_catalogs(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/partcatalog-catalogs"


def new_catalog_root(spark: SparkSession, source_dir: str) -> str:
    """A fresh root for the catalog of ``source_dir`` in its present state;
    ``published_catalog`` finds what is loaded there."""
    return f"{_shared_catalogs(spark)}/{_source_key(spark, source_dir)}-{uuid.uuid4().hex[:8]}"


def published_catalog(spark: SparkSession, source_dir: str) -> CatalogStore:
    """The catalog ``load_catalog`` publishes for ``source_dir``.

    Loaded on first use under the shared work folder and reused while the
    source tables and the code are unchanged, by later jobs of the same
    application and by other applications sharing that folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(_shared_catalogs(spark))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    key = _source_key(spark, source_dir)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    for name in sorted(n for n in names if n.startswith(key + "-")):
        store = CatalogStore(spark, f"{_shared_catalogs(spark)}/{name}")
        if LOAD_REPORTS in store.manifest():
            return store
    root = new_catalog_root(spark, source_dir)
    load_catalog_into(spark, source_dir, root)
    return CatalogStore(spark, root)


def load_report(store: CatalogStore) -> DataFrame:
    """The reports of all loads that make up a catalog."""
    return store.spark.read.schema(REPORT_SCHEMA).json(store.manifest()[LOAD_REPORTS])
