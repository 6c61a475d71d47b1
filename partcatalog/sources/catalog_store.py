"""Catalog storage: twelve Parquet tables published together, with the sorted
listings that lookups read.

A catalog root holds data folders written once (``_data/<txn>/<table>``) and
a numbered manifest (``_manifest/00000001.json``, ...) that lists, per table,
the folders making up its current contents.  Writers stage new folders,
audit them, and publish by writing the next manifest under a temporary name
and renaming it into place: readers see either the old tables or all of the
new ones, never a half-written load.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partcatalog import layout
from partcatalog.sources.part_listings import read_listings

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "pricebook_versions": _schema(
        ("pricebook_version_id", L), ("product_family", S), ("version_code", S), ("version_name", S),
        ("source_workbook_name", S), ("source_file_hash", S), ("is_active", B), ("created_at", TS),
    ),
    "pricebook_sections": _schema(
        ("section_id", L), ("pricebook_version_id", L), ("section_number", S), ("section_number_normalized", S),
        ("sheet_number", S), ("sheet_number_normalized", S), ("title", S), ("title_normalized", S),
        ("source_sheet", S),
    ),
    "parts": _schema(("part_id", L), ("part_number", S), ("part_number_normalized", S), ("is_placeholder", B)),
    "pricebook_items": _schema(
        ("pricebook_item_id", L), ("pricebook_version_id", L), ("section_id", L), ("part_id", L),
        ("description", S), ("logan_part_number", S), ("logan_description", S), ("complete_assembly_number", S),
        ("is_valid_candidate", B), ("invalid_reason", S), ("source_workbook", S), ("source_sheet", S),
        ("source_row_number", I),
    ),
    "attribute_definitions": _schema(
        ("attribute_definition_id", L), ("attribute_name", S), ("display_name", S), ("unit_hint", S)
    ),
    "item_attributes": _schema(
        ("item_attribute_id", L), ("pricebook_item_id", L), ("attribute_definition_id", L),
        ("attribute_value_text", S), ("attribute_value_normalized", S),
    ),
    "item_search_index": _schema(
        ("item_search_index_id", L), ("pricebook_item_id", L), ("search_text", S), ("search_text_version", S)
    ),
    "ingestion_runs": _schema(
        ("ingestion_run_id", L), ("pricebook_version_id", L), ("source_workbook_name", S),
        ("input_row_count", L), ("output_row_count", L), ("valid_candidate_count", L),
        ("invalid_candidate_count", L), ("duplicate_context_count", L), ("status", S), ("error_message", S),
        ("started_at", TS), ("finished_at", TS),
    ),
    "relationship_type_definitions": _schema(
        ("relationship_type_code", S), ("display_name", S), ("description", S), ("is_active", B)
    ),
    "part_relationships": _schema(
        ("relationship_id", L), ("pricebook_version_id", L), ("parent_part_id", L), ("child_part_id", L),
        ("parent_pricebook_item_id", L), ("child_pricebook_item_id", L), ("relationship_type_code", S),
        ("relationship_source", S), ("source_sheet", S), ("source_row_number", I), ("confidence_level", S),
        ("is_verified", B), ("created_at", TS),
    ),
    "domain_synonyms": _schema(
        ("synonym_id", L), ("term", S), ("term_normalized", S), ("canonical_term", S),
        ("canonical_term_normalized", S), ("scope_key", S), ("synonym_type", S), ("applies_to_tool_family", S),
        ("is_active", B),
    ),
    "item_aliases": _schema(
        ("item_alias_id", L), ("part_id", L), ("pricebook_item_id", L), ("alias_text", S),
        ("alias_text_normalized", S), ("alias_type", S), ("source", S), ("is_active", B),
    ),
}
SEED_TABLES = ["attribute_definitions", "relationship_type_definitions"]
# Further entries of a manifest: the sorted listings and the reports of all loads.
LISTINGS = "part_listings"
LOAD_REPORTS = "load_reports"


class CatalogStore:
    """A catalog root: read the published tables, stage new data, publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- manifest -----------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def version(self) -> int:
        """Number of the current manifest, 0 when nothing is published."""
        path = self._Path(self._manifest_dir())
        if not self._fs.exists(path):
            return 0
        numbers = [
            int(s.getPath().getName()[:-5])
            for s in self._fs.listStatus(path)
            if s.getPath().getName().endswith(".json") and s.getPath().getName()[:-5].isdigit()
        ]
        return max(numbers, default=0)

    def manifest(self) -> dict[str, list[str]]:
        n = self.version()
        if n == 0:
            return {}
        stream = self._fs.open(self._Path(f"{self._manifest_dir()}/{n:08d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)["tables"]

    def publish(self, tables: dict[str, list[str]], expected_version: int) -> int:
        """Make ``tables`` (table -> data folders) the current catalog.

        Fails if another publish happened since ``expected_version``.
        """
        n = expected_version + 1
        final = self._Path(f"{self._manifest_dir()}/{n:08d}.json")
        tmp = self._Path(f"{self._manifest_dir()}/.{n:08d}-{uuid.uuid4().hex}.tmp")
        self._fs.mkdirs(self._Path(self._manifest_dir()))
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({"version": n, "tables": tables}, indent=1).encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"catalog {self.root} changed while publishing; nothing was published")
        return n

    # -- data ---------------------------------------------------------------------
    def new_transaction(self) -> str:
        return f"{self.root}/_data/{uuid.uuid4().hex}"

    def stage(self, txn: str, name: str, df: DataFrame) -> str:
        path = f"{txn}/{name}"
        df.select(*CATALOG_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(path)
        return path

    def discard(self, txn: str) -> None:
        """Remove a staging folder this job created."""
        path = self._Path(txn)
        if self._fs.exists(path):
            self._fs.delete(path, True)

    def read(self, name: str, paths: list[str] | None = None) -> DataFrame:
        schema = CATALOG_SCHEMAS[name]
        folders = self.manifest().get(name, []) if paths is None else paths
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def size(self, folder: str) -> int:
        """Bytes of the files in a data folder."""
        return self._fs.getContentSummary(self._Path(folder)).getLength()

    def copy_to(self, root: str) -> CatalogStore:
        """A new catalog at ``root`` with the same contents.  Data folders are
        never changed, so both catalogs share them."""
        copy = CatalogStore(self.spark, root)
        copy.publish(self.manifest(), 0)
        return copy

    def listings(self, keys: DataFrame | None = None, folders: list[str] | None = None) -> DataFrame:
        """Items as lookups show them; with ``keys`` (one column), at least those
        of these part numbers."""
        return read_listings(self.spark, self.manifest().get(LISTINGS, []) if folders is None else folders, keys)

    def tables(self) -> dict[str, DataFrame]:
        current = self.manifest()
        return {name: self.read(name, current.get(name, [])) for name in CATALOG_SCHEMAS}


def seed_rows(spark: SparkSession) -> dict[str, DataFrame]:
    """The seeded definition tables: 11 attribute definitions, 3 relationship types."""
    attributes = [
        (i, name, display, unit) for i, (name, display, unit) in enumerate(layout.ATTRIBUTE_DEFINITIONS, start=1)
    ]
    relationships = [(code, display, text, True) for code, display, text in layout.RELATIONSHIP_TYPES]
    return {
        "attribute_definitions": spark.createDataFrame(attributes, CATALOG_SCHEMAS["attribute_definitions"]),
        "relationship_type_definitions": spark.createDataFrame(
            relationships, CATALOG_SCHEMAS["relationship_type_definitions"]
        ),
    }


def init_catalog(spark: SparkSession, root: str) -> CatalogStore:
    """Create an empty catalog with its seed rows (no-op when one exists)."""
    store = CatalogStore(spark, root)
    if store.version() > 0:
        return store
    txn = store.new_transaction()
    tables: dict[str, list[str]] = {name: [] for name in CATALOG_SCHEMAS}
    for name, df in seed_rows(spark).items():
        tables[name] = [store.stage(txn, name, df.coalesce(1))]
    store.publish(tables, 0)
    return store
