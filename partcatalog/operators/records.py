"""Item records: one traceable 27-column text record per kept Data-sheet row,
with a validity verdict and search text, plus the summaries and checks that
run over records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.text import (
    clean_cells,
    clean_text,
    invalid_reason,
    is_placeholder,
    normalize_part_number,
    search_text,
)


def build_records(rows: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Records from kept Data-sheet rows (see ``sheets.read_data_sheets``).

    ``versions`` maps ``source_workbook`` to ``pricebook_version``; a
    workbook without one gets ''.  Absent headers give ''; no row is dropped.
    Adds ``physical_row`` after the 27 record columns.
    """
    header_of = {c: h for h, c in layout.HEADER_COLUMNS}
    # All cells are cleaned in one expression: one per column makes a method that
    # is too long for the JVM to compile.
    base = rows.withColumn("cells", clean_cells("cells"))
    values: dict[str, Column] = {
        c: F.coalesce(F.get(F.col("cells"), F.col("positions")[c] - 1), F.lit("")) for c in header_of
    }
    if versions is not None:
        base = base.join(F.broadcast(versions), "source_workbook", "left")
        version = F.coalesce(F.col("pricebook_version"), F.lit(""))
    else:
        version = F.lit("")
    staged = base.select(
        version.alias("pricebook_version"),
        "source_workbook",
        clean_text(F.col("source_sheet")).alias("source_sheet"),
        F.col("source_row_number").cast("string").alias("source_row_number"),
        *[values[c].alias(c) for c in header_of],
        "physical_row",
    )
    return staged.select(
        *[
            F.col(c)
            for c in layout.RECORD_COLUMNS
            if c not in ("part_number_normalized", "is_valid_candidate", "invalid_reason", "search_text")
        ],
        normalize_part_number(F.col("part_number"), cleaned=True).alias("part_number_normalized"),
        invalid_reason(F.col("part_number"), F.col("description"), cleaned=True).alias("invalid_reason"),
        "physical_row",
    ).select(
        *[c for c in layout.RECORD_COLUMNS if c not in ("is_valid_candidate", "search_text")],
        F.when(F.col("invalid_reason") == "", F.lit("true")).otherwise(F.lit("false")).alias("is_valid_candidate"),
        search_text({c: F.col(c) for _, c in layout.SEARCH_FIELDS}, cleaned=True).alias("search_text"),
        "physical_row",
    ).select(*layout.RECORD_COLUMNS, "physical_row")


def source_order(df: DataFrame) -> list[Column]:
    """Source order of records: workbook, sheet, integer row number."""
    return [F.col("source_workbook"), F.col("source_sheet"), F.col("source_row_number").cast("int")]


def build_summary(records: DataFrame) -> DataFrame:
    """One row of counts over all records: rows, valid and invalid verdicts,
    blank and placeholder part numbers (placeholders include blanks), and
    duplicate normalized numbers over all records."""
    key = F.col("part_number_normalized")
    has_key = key != ""
    return records.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("is_valid_candidate") == "true").alias("valid_count"),
        F.count_if(F.col("is_valid_candidate") == "false").alias("invalid_count"),
        F.count_if(F.col("part_number") == "").alias("blank_part_number_count"),
        F.count_if(is_placeholder(F.col("part_number"))).alias("placeholder_part_number_count"),
        (F.count_if(has_key) - F.count_distinct(F.when(has_key, key))).alias("duplicate_part_number_count"),
    ).select(*[F.col(c).cast("long").alias(c) for c in [
        "row_count", "valid_count", "invalid_count", "blank_part_number_count",
        "placeholder_part_number_count", "duplicate_part_number_count",
    ]])


def invalid_reason_counts(records: DataFrame) -> DataFrame:
    """Records per non-empty invalid reason."""
    return (
        records.where(F.col("invalid_reason") != "")
        .groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).cast("long").alias("record_count"))
    )


def duplicate_part_contexts(records: DataFrame) -> DataFrame:
    """Distinct non-blank normalized numbers and the repeats beyond them, over
    all records and over valid ones."""
    key = F.col("part_number_normalized")
    has_key = key != ""
    valid = F.col("is_valid_candidate") == "true"
    agg = records.agg(
        F.count_if(has_key).alias("n_all"),
        F.count_distinct(F.when(has_key, key)).alias("d_all"),
        F.count_if(has_key & valid).alias("n_valid"),
        F.count_distinct(F.when(has_key & valid, key)).alias("d_valid"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("all").alias("scope"),
                    F.col("d_all").cast("long").alias("distinct_keys"),
                    (F.col("n_all") - F.col("d_all")).cast("long").alias("duplicate_contexts"),
                ),
                F.struct(
                    F.lit("valid").alias("scope"),
                    F.col("d_valid").cast("long").alias("distinct_keys"),
                    (F.col("n_valid") - F.col("d_valid")).cast("long").alias("duplicate_contexts"),
                ),
            )
        )
    )


def top_values(records: DataFrame, columns: list[str], limit: int = 20) -> DataFrame:
    """For each column, its ``limit`` most frequent non-blank values; ties go
    to the value seen first in source order."""
    from partcatalog.functions.ordering import top_k_per_group

    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(source_order(records))])
    long = records.select(
        order.alias("first_seen"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "cv"
        ),
    ).select("cv.column_name", "cv.value", "first_seen")
    counted = (
        long.where(F.trim(F.col("value")) != "")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"), F.min("first_seen").alias("first_seen"))
    )
    ranked = top_k_per_group(
        counted, ["column_name"], [F.col("value_count").desc(), F.col("first_seen")], limit, "value_rank"
    )
    return ranked.select(
        "column_name", F.col("value_rank").cast("int"), "value", F.col("value_count").cast("long")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Rows that make a catalog load refuse: one per record and failed rule.

    Rules: ``blank_part_number`` (the part number cleans to ''),
    ``blank_part_number_normalized`` (the normalized number cleans to ''),
    ``bad_row_number`` (the row number is not all ASCII digits).  A missing
    canonical column gives one ``missing_column`` row.
    """
    missing = [c for c in layout.RECORD_COLUMNS if c not in records.columns]
    if missing:
        spark = records.sparkSession
        return spark.createDataFrame(
            [(None, None, None, "missing_column", ",".join(missing))],
            "source_workbook string, source_sheet string, source_row_number string, rule string, part_number string",
        )
    rules = F.array(
        F.when(clean_text(F.col("part_number")) == "", F.lit("blank_part_number")),
        F.when(clean_text(F.col("part_number_normalized")) == "", F.lit("blank_part_number_normalized")),
        F.when(~F.coalesce(F.col("source_row_number").rlike(r"\A[0-9]+\z"), F.lit(False)), F.lit("bad_row_number")),
    )
    return records.select(
        "source_workbook",
        "source_sheet",
        "source_row_number",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
        "part_number",
    )


def part_spelling_variants(records: DataFrame) -> DataFrame:
    """Normalized numbers written more than one way: one row per key and
    spelling with its record count (placeholders left out)."""
    spelled = (
        records.where(~is_placeholder(F.col("part_number")))
        .groupBy("part_number_normalized", "part_number")
        .agg(F.count(F.lit(1)).cast("long").alias("record_count"))
    )
    spellings = spelled.groupBy("part_number_normalized").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        spelled.join(spellings.where(F.col("spellings") >= 2), "part_number_normalized", "left_semi")
        .select("part_number_normalized", "part_number", "record_count")
    )


EXAMPLE_COLUMNS = ["source_row_number", "section_number", "title", "description", "part_number", "complete_assembly_number"]
INVALID_SAMPLE_COLUMNS = ["source_row_number", "section_number", "title", "description", "part_number", "invalid_reason", "search_text"]


def duplicate_part_samples(records: DataFrame, limit: int = 25, examples: int = 5) -> DataFrame:
    """The most repeated non-blank normalized part numbers (count above 1,
    ties to the first seen), each with its count and first ``examples`` rows
    in source order.  Invalid rows count too."""
    from partcatalog.functions.ordering import top_k_per_group

    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(source_order(records))])
    keyed = records.where(F.trim(F.col("part_number_normalized")) != "").withColumn("first_seen", order)
    counts = (
        keyed.groupBy("part_number_normalized")
        .agg(F.count(F.lit(1)).alias("context_count"), F.min("first_seen").alias("first_seen"))
        .where(F.col("context_count") > 1)
        .orderBy(F.col("context_count").desc(), F.col("first_seen"))
        .limit(limit)
    )
    ranked_keys = counts.withColumn(
        "sample_rank", F.row_number().over(Window.orderBy(F.col("context_count").desc(), F.col("first_seen")))
    ).drop("first_seen")
    rows = keyed.join(F.broadcast(ranked_keys.select("part_number_normalized")), "part_number_normalized", "left_semi")
    firsts = top_k_per_group(rows, ["part_number_normalized"], [F.col("first_seen")], examples, "example_rank")
    return firsts.join(ranked_keys, "part_number_normalized").select(
        F.col("sample_rank").cast("int"), "part_number_normalized", F.col("context_count").cast("long"),
        F.col("example_rank").cast("int"), *EXAMPLE_COLUMNS,
    )


def invalid_row_samples(records: DataFrame, limit: int = 25) -> DataFrame:
    """The first ``limit`` records in source order whose flag is exactly 'false'."""
    invalid = records.where(F.col("is_valid_candidate") == "false")
    first = invalid.orderBy(*source_order(invalid)).limit(limit)
    return first.withColumn(
        "sample_rank", F.row_number().over(Window.orderBy(*source_order(first))).cast("int")
    ).select("sample_rank", *INVALID_SAMPLE_COLUMNS)


QUALITY_REQUIRED = layout.RECORD_COLUMNS[:10] + ["is_valid_candidate", "invalid_reason", "search_text"]


def quality_report(records: DataFrame, top: int = 20) -> DataFrame:
    """A data-quality report over records in long form, one row per entry:
    ``section`` is 'metric' (counts), 'missing_column', 'top_section_number',
    'top_title', 'top_invalid_reason', 'duplicate_part' or 'invalid_row';
    ``item_rank`` orders entries within a section.  Missing columns are listed;
    counts that need one are null and lists that need one are empty."""
    spark = records.sparkSession
    schema = "section string, item_rank int, name string, value string, entry_count bigint"
    missing = [c for c in QUALITY_REQUIRED if c not in records.columns]
    pieces = [spark.createDataFrame([("missing_column", i + 1, c, None, None) for i, c in enumerate(missing)], schema)]
    column_count = len(records.columns)
    absent = [c for c in layout.RECORD_COLUMNS if c not in records.columns]
    records = records.withColumns({c: F.lit(None).cast("string") for c in absent})
    valid = F.col("is_valid_candidate") == "true"
    key = F.col("part_number_normalized")
    has_key = F.trim(key) != ""
    metrics = records.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(valid).alias("valid_count"),
        F.count_if(F.col("is_valid_candidate") == "false").alias("invalid_count"),
        F.count_distinct(F.when(valid & has_key, key)).alias("unique_valid_part_numbers"),
        (F.count_if(valid & has_key) - F.count_distinct(F.when(valid & has_key, key))).alias("duplicate_valid_part_numbers"),
        F.count_if(F.trim(F.col("search_text")) == "").alias("empty_search_text"),
    )
    flag, number = "is_valid_candidate", "part_number_normalized"
    names = {"row_count": [], "valid_count": [flag], "invalid_count": [flag], "unique_valid_part_numbers": [flag, number],
             "duplicate_valid_part_numbers": [flag, number], "empty_search_text": ["search_text"]}
    pieces.append(metrics.select(F.inline(F.array(*[
        F.struct(F.lit("metric").alias("section"), F.lit(i + 1).alias("item_rank"), F.lit(n).alias("name"),
                 F.lit(None).cast("string").alias("value"), (F.lit(None) if set(needed) & set(absent) else F.col(n)).cast("long").alias("entry_count"))
        for i, (n, needed) in enumerate(names.items())
    ]))))
    pieces.append(spark.createDataFrame([("metric", len(names) + 1, "column_count", None, column_count)], schema))
    for column in ["section_number", "title", "invalid_reason"]:
        pieces.append(top_values(records, [column], top).select(
            F.lit(f"top_{column}").alias("section"), F.col("value_rank").alias("item_rank"), F.lit(column).alias("name"),
            "value", F.col("value_count").alias("entry_count")))
    pieces.append(duplicate_part_samples(records).select(
        F.lit("duplicate_part").alias("section"), ((F.col("sample_rank") - 1) * 100 + F.col("example_rank")).alias("item_rank"),
        "part_number_normalized", F.to_json(F.struct(*EXAMPLE_COLUMNS)).alias("value"), "context_count"))
    pieces.append(invalid_row_samples(records).select(
        F.lit("invalid_row").alias("section"), "sample_rank", "part_number",
        F.to_json(F.struct(*INVALID_SAMPLE_COLUMNS)).alias("value"), F.lit(None).cast("long")))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.union(piece.toDF(*out.columns))
    return out.select(*[F.col(c).cast(t) for c, t in
                        [("section", "string"), ("item_rank", "int"), ("name", "string"), ("value", "string"), ("entry_count", "bigint")]])


SAMPLE_RECORD_COLUMNS = [
    "source_row_number", "section_number", "title", "description", "part_number", "complete_assembly_number",
    "is_valid_candidate", "invalid_reason", "search_text",
]


def build_report(records: DataFrame, sample_limit: int = 10) -> DataFrame:
    """The build summary as one row: the counts of ``build_summary``, the
    records per invalid reason (most frequent first) and the first
    ``sample_limit`` records in source order (nine columns).  The reason
    counts (at most three rows) and the sample (at most ``sample_limit``
    rows) are small by construction and are assembled on the driver."""
    spark = records.sparkSession
    counts = build_summary(records).first().asDict()
    reasons = sorted(
        ((r.invalid_reason, r.record_count) for r in invalid_reason_counts(records).collect()),
        key=lambda x: (-x[1], x[0]),
    )
    sample = records.orderBy(*source_order(records)).limit(sample_limit).select(*SAMPLE_RECORD_COLUMNS).collect()
    schema = (
        ", ".join(f"{c} bigint" for c in counts)
        + ", invalid_reason_counts array<struct<invalid_reason:string,record_count:bigint>>"
        + ", sample_records array<struct<" + ",".join(f"{c}:string" for c in SAMPLE_RECORD_COLUMNS) + ">>"
    )
    row = (*counts.values(), reasons, [tuple(r) for r in sample])
    return spark.createDataFrame([row], schema)
