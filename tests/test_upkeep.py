"""Compaction, withdrawal of versions, and audits of added rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import normalized
from partcatalog.operators import audits
from partcatalog.plans import upkeep
from partcatalog.plans.catalog import published_catalog
from partcatalog.plans.records import item_records
from partcatalog.sources import tables
from partcatalog.sources.catalog_store import CATALOG_SCHEMAS, CatalogStore


def contents(store) -> dict[str, list]:
    tables = {**store.tables(), "listings": store.listings()}
    return {name: normalized(table.collect(), table.columns) for name, table in tables.items()}


@pytest.fixture(scope="module")
def appended(spark, medium_dir, tmp_path_factory):
    """A catalog of all workbooks, which are accepted once the rows without a
    part number are taken out."""
    folder = tmp_path_factory.mktemp("appended")
    blank = item_records(spark, medium_dir).where("part_number = ''").select("source_workbook", "source_sheet", "physical_row")
    rows = tables.sheet_rows(spark, medium_dir).join(blank, blank.columns, "left_anti")
    rows.write.parquet(f"{folder}/source/sheet_rows.parquet")
    tables.workbook_files(spark, medium_dir).write.parquet(f"{folder}/source/workbook_files.parquet")
    upkeep.append_catalog_version(spark, f"{folder}/source", root=f"{folder}/root")
    return CatalogStore(spark, f"{folder}/root")


def test_compaction_that_stops_midway_leaves_the_catalog(appended, tmp_path, monkeypatch):
    store = appended.copy_to(str(tmp_path / "copy"))
    before = store.manifest()
    monkeypatch.setattr(upkeep, "write_listings", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        upkeep.compact(store)
    assert store.manifest() == before
    assert store.read("pricebook_items").count() == appended.read("pricebook_items").count()


def test_unknown_version_is_an_error(appended, tmp_path):
    store = appended.copy_to(str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="no version"):
        upkeep.withdraw(store, "no such version")
    assert store.version() == 1


def test_default_is_the_latest_version(spark, small_dir):
    versions = published_catalog(spark, small_dir).read("pricebook_versions")
    report = {r.table_name: r for r in upkeep.withdraw_catalog_version(spark, small_dir).collect()}
    assert report["pricebook_versions"].removed_rows == 1
    assert published_catalog(spark, small_dir).read("pricebook_versions").count() == versions.count()


def test_added_rows_are_audited_like_a_whole_catalog(appended):
    """Faults made by hand in copies of stored rows."""
    catalog = appended.tables()
    last = catalog["pricebook_versions"].agg(F.max("pricebook_version_id")).first()[0]
    is_new = F.col("pricebook_version_id") == last
    items = catalog["pricebook_items"]
    new_items = items.where(is_new)
    new_ids = new_items.select("pricebook_item_id")
    added, before = {}, dict(catalog)

    def divide(name, new):
        added[name] = new
        before[name] = catalog[name].join(new.select(*audits.PRIMARY_KEYS[name]), audits.PRIMARY_KEYS[name], "left_anti")

    divide("pricebook_items", new_items)
    divide("pricebook_sections", catalog["pricebook_sections"].where(is_new))
    divide("item_attributes", catalog["item_attributes"].join(new_ids, "pricebook_item_id", "left_semi").select(catalog["item_attributes"].columns))
    divide("parts", catalog["parts"].orderBy(F.desc("part_id")).limit(5))
    assert audits.audit_added(added, before) == []

    one_old = before["parts"].orderBy("part_id").limit(1)
    faults = {
        "parts": one_old.withColumn("part_id", F.lit(10**9).cast("long")),  # an old number again
        "pricebook_items": before["pricebook_items"].limit(1).withColumn("part_id", F.lit(-5).cast("long")),  # an old id, no such part
        "pricebook_sections": added["pricebook_sections"].limit(1).withColumn("title", F.lit(None).cast("string")).withColumn("section_id", F.lit(10**9).cast("long")),
        "item_attributes": added["item_attributes"].limit(1).withColumn("pricebook_item_id", F.lit(10**9).cast("long")),
    }
    for name, rows in faults.items():
        rows = rows.select(*CATALOG_SCHEMAS[name].fieldNames())
        broken = {**added, name: added[name].select(rows.columns).unionByName(rows)}
        whole = {t: before[t].unionByName(broken[t]) if t in broken else before[t] for t in before}
        found = audits.audit_added(broken, before)
        assert found
        assert sorted(found) == sorted(audits.audit_summary(whole, only=set(added))), name
