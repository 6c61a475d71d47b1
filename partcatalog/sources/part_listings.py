"""The catalog's listings: every item with what a lookup shows of it, sorted by
part number.

The rows of a load are written as files that each hold one range of part numbers,
next to a small table of these ranges.  A reader that knows which numbers it needs
opens only the files that may hold them, so answering a few lookups doesn't read
more as the catalog grows.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "part_number_normalized"
LISTING_SCHEMA = (
    "pricebook_version_id bigint, pricebook_item_id bigint, part_id bigint, part_number string, part_number_normalized string, "
    "description string, logan_part_number string, logan_description string, complete_assembly_number string, "
    "is_valid_candidate boolean, product_family string, version_name string, section_number string, sheet_number string, "
    "section_title string, source_workbook string, source_sheet string, source_row_number int, search_text_preview string, "
    "version_created_at timestamp"
)
RANGE_SCHEMA = "path string, first_key string, last_key string"
# Whoever asks for more part numbers than this reads all files.
MOST_KEYS = 20_000


def write_listings(context: DataFrame, folder: str) -> None:
    """Write items with their context under ``folder``.  A part number with many
    items may span several files."""
    order = [KEY, "pricebook_item_id"]
    rows = f"{folder}/rows"
    columns = [column.split()[0] for column in LISTING_SCHEMA.split(", ")]
    context.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(rows)
    written = context.sparkSession.read.schema(LISTING_SCHEMA).parquet(rows)
    name = F.col("_metadata.file_name").alias("name")
    ranges = written.select(KEY, name).groupBy("name").agg(F.min(KEY).alias("first_key"), F.max(KEY).alias("last_key"))
    path = F.concat(F.lit(f"{rows}/"), F.col("name")).alias("path")
    ranges.select(path, "first_key", "last_key").coalesce(1).write.parquet(f"{folder}/ranges")


def read_listings(spark: SparkSession, folders: list[str], keys: DataFrame | None = None) -> DataFrame:
    """The listings in ``folders``; with ``keys`` (one column of part numbers), at
    least those of these numbers."""
    if keys is None:
        return _read(spark, [f"{folder}/rows" for folder in folders])
    wanted = sorted(r[0] for r in keys.dropna().distinct().limit(MOST_KEYS + 1).collect())
    if len(wanted) > MOST_KEYS:
        return read_listings(spark, folders)
    if not wanted or not folders:
        return spark.createDataFrame([], LISTING_SCHEMA)
    ranges = spark.read.schema(RANGE_SCHEMA).parquet(*[f"{folder}/ranges" for folder in folders])
    files = []
    for r in ranges.where((F.col("last_key") >= wanted[0]) & (F.col("first_key") <= wanted[-1])).collect():
        at = bisect_left(wanted, r.first_key)
        if at < len(wanted) and wanted[at] <= r.last_key:
            files.append(r.path)
    # The bounds let the scan skip parts of files.
    return _read(spark, sorted(files)).where(F.col(KEY).between(wanted[0], wanted[-1]))


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return spark.read.schema(LISTING_SCHEMA).parquet(*paths)
