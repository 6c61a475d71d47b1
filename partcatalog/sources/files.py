"""File sources and sinks: record CSV folders, JSON reports and file
fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partcatalog import layout

RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in layout.RECORD_COLUMNS])

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": None,
    "emptyValue": '""',
}


def write_records_csv(records: DataFrame, path: str) -> None:
    """The 27 record columns, in order, as a headered CSV folder.

    Every value is quoted, so 'N/A', 'NULL', leading zeros, inch marks,
    commas, quotes and line breaks all survive a read-back.
    """
    out = records.select(*layout.RECORD_COLUMNS)
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered record CSV folder with every column as text; an empty
    field reads as '' and a missing path is an error."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"item records CSV not found: {path}")
    df = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(RECORD_SCHEMA)
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in layout.RECORD_COLUMNS])


def write_report(report: DataFrame, path: str) -> None:
    """Save a report DataFrame as UTF-8 JSON lines, keeping null fields."""
    report.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def fingerprint_contents(expected: DataFrame, contents: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each expected file (``file_id``, ``file_name``, ``folder``)
    whose bytes are among ``contents`` (``file_id``, ``content``); null for the others."""
    digests = contents.select("file_id", F.sha2("content", 256).alias("sha256"))
    return expected.join(digests, "file_id", "left").select("file_id", "file_name", "folder", "sha256")


def fingerprint_files(spark: SparkSession, expected: DataFrame, root: str | None) -> DataFrame:
    """SHA-256 (hex) of each expected file, null when the file is absent.

    ``expected`` has ``file_id``, ``folder`` and ``file_name``; files are
    looked up at ``<root>/<folder>/<file_name>``.  Contents are read by the
    ``binaryFile`` source on executors; only the digest leaves the task.
    """
    wanted = expected.select(
        "file_id",
        "file_name",
        "folder",
        F.concat_ws("/", F.lit((root or "").rstrip("/")), F.col("folder"), F.col("file_name")).alias("expected_path"),
    )
    if root is None:
        return wanted.select("file_id", "file_name", "folder", F.lit(None).cast("string").alias("sha256"))
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path"), F.sha2(F.col("content"), 256).alias("sha256"))
    )
    normalized = found.select(F.regexp_replace("path", "^file:", "").alias("p"), "sha256")
    return wanted.join(
        normalized, F.regexp_replace(wanted.expected_path, "^file:", "") == normalized.p, "left"
    ).select("file_id", "file_name", "folder", "sha256")
