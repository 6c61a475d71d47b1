"""Upkeep of a published catalog: merging the small files that appends leave, and
withdrawing a faulty version.

Both write new data folders next to the old ones and publish them with one
manifest, so readers see the catalog before or after, never in between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.operators import audits
from partcatalog.operators import tables as tb
from partcatalog.plans.analytics import append_catalog_version
from partcatalog.plans.catalog import LoadRefused, load_report, published_catalog
from partcatalog.session import new_work_path
from partcatalog.sources import files as file_io
from partcatalog.sources.catalog_store import CATALOG_SCHEMAS, LISTINGS, LOAD_REPORTS, CatalogStore
from partcatalog.sources.part_listings import write_listings

# A table is merged once it has more files than one for each of so many bytes; the
# merged files are about twice as large, so that a merged table is left alone.
SMALL_FILE = 64 << 20


def _extent(store: CatalogStore, name: str, folders: list[str]) -> tuple[int, int]:
    """Rows of a table and the files that hold them."""
    if not folders:
        return 0, 0
    file = F.col("_metadata.file_path").alias("file")
    per_file = store.read(name, folders).select(file).groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    return tuple(per_file.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first())


def compact(store: CatalogStore) -> DataFrame:
    """Merge the small files of every table and of the sorted listings.

    Rows keep their values and are sorted by id.  Returns, for the loaded
    tables, ``(table_name, row_count, files_before, files_after)``.  A catalog
    without small files is left as it is.  The old files stay for readers that
    have them open.
    """
    version, current, txn = store.version(), store.manifest(), store.new_transaction()
    merged, extents = dict(current), {}
    try:
        for name in CATALOG_SCHEMAS:
            folders = current.get(name, [])
            rows, files = before = _extent(store, name, folders)
            size = sum(map(store.size, folders))
            if files > max(1, -(-size // SMALL_FILE)):
                key = audits.PRIMARY_KEYS[name]
                table = store.read(name, folders).repartitionByRange(max(1, -(-size // (2 * SMALL_FILE))), *key)
                merged[name] = [store.stage(txn, name, table.sortWithinPartitions(*key))]
            extents[name] = before, _extent(store, name, merged.get(name, [])) if merged.get(name) != folders else before
            if extents[name][1][0] != rows:
                raise RuntimeError(f"{name}: {rows} rows before merging, {extents[name][1][0]} after")
        if len(current.get(LISTINGS, [])) > 1 and merged["pricebook_items"] != current["pricebook_items"]:
            write_listings(store.listings(), f"{txn}/{LISTINGS}")
            merged[LISTINGS] = [f"{txn}/{LISTINGS}"]
        if merged != current:
            store.publish(merged, version)
    except BaseException:
        store.discard(txn)
        raise
    figures = [(name, extents[name][0][0], extents[name][0][1], extents[name][1][1]) for name in layout.LOADED_TABLES]
    return store.spark.createDataFrame(figures, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def _removed_rows(store: CatalogStore, version_id: int, work: str) -> dict[str, DataFrame]:
    """Primary keys of all rows that go with a version: the version, what refers
    to it, parts that no other item has, and what refers to any of these."""
    catalog = store.tables()
    removed: dict[str, DataFrame] = {}

    def remove(name: str, keys: DataFrame) -> None:
        keys.distinct().write.parquet(f"{work}/{name}")
        removed[name] = store.spark.read.parquet(f"{work}/{name}")

    def referring(name: str) -> DataFrame:
        """Rows of a table that refer to a removed row."""
        rows, key = catalog[name], audits.PRIMARY_KEYS[name]
        found = [
            rows.join(removed[parent].select(F.col(parent_key).alias(column)), column, "left_semi").select(*key)
            for child, _, column, parent, parent_key in audits.FOREIGN_KEYS
            if child == name and parent in removed
        ]
        return reduce(DataFrame.unionByName, found)

    remove("pricebook_versions", catalog["pricebook_versions"].where(F.col("pricebook_version_id") == version_id).select("pricebook_version_id"))
    for name in ("pricebook_sections", "pricebook_items"):
        remove(name, referring(name))
    items = catalog["pricebook_items"]
    gone = items.join(removed["pricebook_items"], "pricebook_item_id", "left_semi").select("part_id")
    left = items.join(removed["pricebook_items"], "pricebook_item_id", "left_anti").select("part_id")
    remove("parts", gone.join(left, "part_id", "left_anti"))
    for name in ("item_attributes", "item_search_index", "ingestion_runs", "part_relationships", "item_aliases"):
        remove(name, referring(name))
    return removed


def withdraw(store: CatalogStore, version_code: str | None = None) -> DataFrame:
    """Remove a version (default: the latest) and all that depends on it from
    the catalog, and make the latest remaining version of its family active.

    Only data folders that hold removed rows are written anew.  The result is
    audited before it is published.  Returns ``(table_name, removed_rows,
    remaining_rows)``.  An unknown code raises ``ValueError``.
    """
    version, current, txn = store.version(), store.manifest(), store.new_transaction()
    versions = store.read("pricebook_versions")
    found = versions if version_code is None else versions.where(F.col("version_code") == version_code)
    latest = found.orderBy(F.desc("created_at"), F.desc("pricebook_version_id")).first()
    if latest is None:
        raise ValueError(f"the catalog has no version {version_code!r}" if version_code is not None else "the catalog has no version")
    version_id = F.lit(latest.pricebook_version_id)
    work = new_work_path(store.spark, "withdraw")
    reduced, figures = dict(current), []

    def split(name: str, rows: DataFrame, column: str) -> tuple[list[str], list[str]]:
        """A table's folders without and with some of ``rows``."""
        paths = rows.select(F.regexp_replace(F.col(column), r"/[^/]*$", "").alias("folder")).distinct().collect()
        touched = [f for f in current[name] if any(r.folder.endswith(f) or r.folder.endswith(f"{f}/rows") for r in paths)]
        return [f for f in current[name] if f not in touched], touched

    try:
        for name, keys in _removed_rows(store, latest.pricebook_version_id, work).items():
            total, key = store.read(name).count(), audits.PRIMARY_KEYS[name]
            n = keys.count()
            figures.append((name, n, total - n))
            if name == "pricebook_versions":
                reduced[name] = [store.stage(txn, name, tb.mark_active(versions.join(keys, key, "left_anti")).coalesce(1))]
            elif n:
                places = store.read(name).select(*key, F.col("_metadata.file_path").alias("file")).join(keys, key, "left_semi")
                others, touched = split(name, places, "file")
                reduced[name] = [*others, store.stage(txn, name, store.read(name, touched).join(keys, key, "left_anti"))]
        listed = store.listings().select("pricebook_version_id", F.col("_metadata.file_path").alias("file")).where(
            F.col("pricebook_version_id") == version_id
        )
        others, touched = split(LISTINGS, listed, "file")
        if touched:
            write_listings(store.listings(folders=touched).where(F.col("pricebook_version_id") != version_id), f"{txn}/{LISTINGS}")
            reduced[LISTINGS] = [*others, f"{txn}/{LISTINGS}"]
        file_io.write_report(load_report(store).where(F.col("version_code") != latest.version_code), f"{txn}/load_report")
        reduced[LOAD_REPORTS] = [f"{txn}/load_report"]
        if problems := audits.audit_summary({name: store.read(name, reduced.get(name, [])) for name in CATALOG_SCHEMAS}):
            raise LoadRefused("the catalog without the version failed its audits: " + "; ".join(problems))
        store.publish(reduced, version)
    except BaseException:
        store.discard(txn)
        raise
    finally:
        store.discard(work)
    loaded = [row for row in figures if row[0] in layout.LOADED_TABLES]
    return store.spark.createDataFrame(loaded, "table_name string, removed_rows bigint, remaining_rows bigint")


def compact_catalog(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load a catalog in two steps at ``root`` (default: a fresh folder under the
    shared work folder) and merge the small files this leaves."""
    target = root or new_work_path(spark, "catalog-compacted")
    append_catalog_version(spark, source_dir, root=target)
    return compact(CatalogStore(spark, target))


def withdraw_catalog_version(
    spark: SparkSession, source_dir: str, version_code: str | None = None, root: str | None = None
) -> DataFrame:
    """Withdraw a version (default: the latest) from a copy of the source
    folder's catalog at ``root`` (default: a fresh folder under the shared work
    folder).  The copy shares the data folders that it doesn't change."""
    copy = published_catalog(spark, source_dir).copy_to(root or new_work_path(spark, "catalog-withdrawn"))
    return withdraw(copy, version_code)
