"""Reading Data sheets out of the cell grid.

The grid has one row per physical spreadsheet row: ``(source_workbook,
source_sheet, physical_row, cells)``.  These operators find each sheet's
header row, name the columns below it and number the kept data rows, all as
DataFrame transformations keyed by workbook.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partcatalog import layout
from partcatalog.functions.names import unique_header_names
from partcatalog.functions.ordering import top_k_per_group
from partcatalog.functions.text import WHITESPACE_CLASS, clean_cells, clean_text, is_blank


# Physical rows that share one number of bits; shifts by all of them stay within it.
BLOCK_ROWS = 62


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def clean_grid(grid: DataFrame) -> DataFrame:
    """The grid with every cell cleaned (null to '', whitespace collapsed,
    'nan'/'none' to '')."""
    return grid.withColumn("cells", clean_cells("cells"))


def has_content(cells: Column) -> Column:
    """True when some cell is non-empty after cleaning (stops at the first)."""
    return F.exists(F.coalesce(cells, F.array().cast("array<string>")), lambda x: ~is_blank(x))


def header_score(cells: Column) -> Column:
    """Non-empty cells + 10 x required headers present + 3 x important headers
    present; each known name counts once however often it appears."""
    non_empty = F.size(F.filter(cells, lambda x: x != ""))
    required = F.size(F.array_intersect(_lit_array(layout.REQUIRED_HEADERS), cells))
    important = F.size(F.array_intersect(_lit_array(layout.IMPORTANT_HEADERS), cells))
    return non_empty + F.lit(layout.REQUIRED_WEIGHT) * required + F.lit(layout.IMPORTANT_WEIGHT) * important


def detect_header_rows(grid: DataFrame, scan_rows: int = layout.HEADER_SCAN_ROWS) -> DataFrame:
    """Header row and width of every workbook's sheet in ``grid``.

    Scores the first ``scan_rows`` physical rows; rows that are missing score
    0.  The best score wins, the earliest row on ties.  Exact copies of a row
    do not change a maximum, so no de-duplication is needed here.  Returns
    ``source_workbook, header_row, score, required_found, header_cells,
    width`` (the longest row of the sheet).
    """
    candidate = F.struct(header_score(F.col("cells")).alias("score"), (-F.col("physical_row")).alias("neg_row"), F.col("cells"))
    # The width is a hash aggregate over every row; only the few scanned rows
    # are cleaned and go through the (sort-based) aggregate that keeps the
    # best header cells.
    widths = grid.groupBy("source_workbook").agg(F.max(F.size(F.coalesce("cells", F.array()))).alias("width"))
    scanned = (
        clean_grid(grid.where(F.col("physical_row") <= scan_rows))
        .groupBy("source_workbook")
        .agg(F.max(candidate).alias("b"))
    )
    best = widths.join(scanned, "source_workbook", "left")
    has_best = F.coalesce(F.col("b.score"), F.lit(0)) > 0
    header_row = F.when(has_best, -F.col("b.neg_row")).otherwise(F.lit(1)).cast("int")
    header_cells = F.when(has_best, F.col("b.cells")).otherwise(F.lit(None))
    return best.select(
        "source_workbook",
        header_row.alias("header_row"),
        F.coalesce(F.col("b.score"), F.lit(0)).cast("int").alias("score"),
        header_cells.alias("header_cells"),
        "width",
    ).select(
        "source_workbook",
        "header_row",
        "score",
        F.filter(
            _lit_array(layout.REQUIRED_HEADERS),
            lambda h: F.coalesce(F.array_contains(F.col("header_cells"), h), F.lit(False)),
        ).alias("required_found"),
        "header_cells",
        "width",
    )


def header_layouts(headers: DataFrame) -> DataFrame:
    """Column names of each sheet: the header cells padded to the sheet width
    (its longest row), blanks named by position and repeats made unique.

    Adds ``names`` and ``positions`` (a struct with the 1-based position of
    each known header, 0 when absent) to the rows of ``detect_header_rows``.
    """
    padded = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("width"), F.lit(1))),
        lambda p: F.coalesce(F.get(F.col("header_cells"), p - 1), F.lit("")),
    )
    with_names = (
        headers.withColumn("padded", F.when(F.col("width") > 0, padded).otherwise(F.array().cast("array<string>")))
        .withColumn("names", unique_header_names(F.col("padded")))
        .drop("padded")
    )
    positions = F.struct(
        *[F.array_position(F.col("names"), h).cast("int").alias(c) for h, c in layout.HEADER_COLUMNS]
    )
    return with_names.withColumn("positions", positions)


def _blocks(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """What numbering needs to know of every ``BLOCK_ROWS`` physical rows of a
    sheet: one bit per kept row, the kept rows before them and whether rows have
    copies; with the columns of ``layouts``."""
    first_row = F.col("block.number") * BLOCK_ROWS
    below_header = F.least(F.greatest(F.col("header_row") + 1 - first_row, F.lit(0)), F.lit(BLOCK_ROWS)).cast("int")
    filled = grid.groupBy("block").agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(physical_row, {BLOCK_ROWS}) AS INT))")).alias("filled"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("block.source_workbook", "block.source_sheet").orderBy("block.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        filled.join(layouts, F.col("block.source_workbook") == layouts.source_workbook)
        .drop("source_workbook")
        .withColumn("copied", F.col("rows") > F.bit_count("filled"))
        .withColumn("kept", F.col("filled").bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), below_header)))
        .withColumn("kept_before", F.coalesce(F.sum(F.bit_count("kept")).over(earlier), F.lit(0)))
        .drop("filled", "rows")
    )


def kept_data_rows(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows below each header with at least one non-empty cleaned cell, exact
    copies counted once, numbered: ``source_row_number`` = header row + rank
    among kept rows.  Cells stay as delivered; ``value_at`` cleans the ones
    a job reads.

    Rows are numbered by counts per block of rows, so their cells are moved once
    and never sorted, and a large sheet is shared by many tasks.  Only blocks that
    hold copies are searched for them.
    """
    number = F.expr(f"(physical_row - pmod(physical_row, {BLOCK_ROWS})) div {BLOCK_ROWS}").alias("number")
    filled = grid.where(has_content(F.col("cells"))).select(
        F.struct("source_workbook", "source_sheet", number).alias("block"), "physical_row", "cells"
    )
    blocks = _blocks(filled, layouts.select("source_workbook", "header_row", "names", "positions", "width"))
    up_to_row = F.expr(f"shiftleft(2L, CAST(pmod(physical_row, {BLOCK_ROWS}) AS INT)) - 1")
    rank = F.col("kept_before") + F.bit_count(F.col("kept").bitwiseAND(up_to_row))
    numbered = filled.join(blocks.hint("shuffle_hash"), "block").where(F.col("physical_row") > F.col("header_row"))
    once = numbered.where(~F.col("copied")).unionByName(numbered.where("copied").dropDuplicates(["block", "physical_row"]))
    return once.select(
        "block.source_workbook", "block.source_sheet", "physical_row", "cells", "header_row", "names", "positions", "width",
        (F.col("header_row") + rank).cast("int").alias("source_row_number"),
    )


def value_at(position: Column) -> Column:
    """The cleaned cell at a 1-based header position ('' when absent)."""
    return clean_text(F.get(F.col("cells"), position - 1))


def read_data_sheets(grid: DataFrame, scan_rows: int = layout.HEADER_SCAN_ROWS) -> tuple[DataFrame, DataFrame]:
    """Header detection and promotion for the Data-sheet grid.

    Returns ``(layouts, rows)``: one layout row per workbook and the kept
    data rows with their cleaned cells and row numbers.
    """
    layouts = header_layouts(detect_header_rows(grid, scan_rows))
    return layouts, kept_data_rows(grid, layouts)


def promoted_cells(grid: DataFrame) -> DataFrame:
    """Long form of each Data sheet below its header: one row per kept row and
    non-empty cell, with the column's unique name."""
    layouts, rows = read_data_sheets(grid)
    exploded = (
        rows.select("source_workbook", "physical_row", "names", F.posexplode("cells").alias("pos", "raw"))
        .withColumn("cell_value", clean_text(F.col("raw")))
        .where(F.col("cell_value") != "")
    )
    return exploded.select(
        "source_workbook",
        "physical_row",
        (F.col("pos") + 1).cast("int").alias("column_position"),
        F.get(F.col("names"), F.col("pos")).alias("column_name"),
        "cell_value",
    )


def header_census(layouts: DataFrame) -> DataFrame:
    """One row per distinct header-name list, with the number of workbooks
    using it, the required headers it lacks and its unknown headers."""
    grouped = layouts.groupBy(F.col("names").alias("header_names")).agg(
        F.count(F.lit(1)).alias("workbook_count")
    )
    return grouped.select(
        "header_names",
        "workbook_count",
        F.filter(_lit_array(layout.REQUIRED_HEADERS), lambda h: ~F.array_contains("header_names", h)).alias(
            "missing_required"
        ),
        F.filter("header_names", lambda n: ~F.array_contains(_lit_array(layout.KNOWN_HEADERS), n)).alias(
            "unknown_headers"
        ),
    )


def sheet_previews(layouts: DataFrame, rows: DataFrame, sample_limit: int = 10) -> DataFrame:
    """Per workbook: header row, kept-row count, column names (after the two
    lineage columns), required headers present and missing, non-empty counts
    of the important headers present, and the first kept rows as maps of the
    lineage columns and the leading important headers."""
    header_of = dict(layout.HEADER_COLUMNS)

    def present(headers: list[str], value: Callable[[str], Column], kind: str) -> Column:
        """``(column, value)`` of those headers that the sheet has."""
        pairs = [
            F.when(F.col("positions")[header_of[h]] > 0, F.struct(F.lit(h).alias("column"), value(h).alias(kind)))
            for h in headers
        ]
        return F.filter(F.array(*pairs), lambda p: p.isNotNull())

    def cell(header: str) -> Column:
        return value_at(F.col("positions")[header_of[header]])

    fills = [F.count_if(cell(h) != "").alias(f"fill_{header_of[h]}") for h in layout.PREVIEW_HEADERS]
    counts = rows.groupBy("source_workbook").agg(F.count(F.lit(1)).alias("row_count"), *fills)
    lineage = F.create_map(
        F.lit("__source_sheet"), F.col("source_sheet"), F.lit("__source_row_number"), F.col("source_row_number").cast("string")
    )
    sampled = present(layout.PREVIEW_HEADERS[: layout.PREVIEW_SAMPLE_COLUMNS], cell, "value")
    firsts = top_k_per_group(
        rows.select("source_workbook", "physical_row", F.map_concat(lineage, F.map_from_entries(sampled)).alias("sample")),
        ["source_workbook"],
        [F.col("physical_row")],
        sample_limit,
        "sample_rank",
    )
    samples = firsts.groupBy("source_workbook").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct("sample_rank", "sample")),
                lambda a, b: (a["sample_rank"] - b["sample_rank"]).cast("int"),
            ),
            lambda s: s["sample"],
        ).alias("sample_rows")
    )
    columns = F.concat(F.array(F.lit("__source_sheet"), F.lit("__source_row_number")), F.col("names"))
    filled = present(
        layout.PREVIEW_HEADERS, lambda h: F.coalesce(F.col(f"fill_{header_of[h]}"), F.lit(0)).cast("long"), "non_empty"
    )
    required = _lit_array(layout.REQUIRED_HEADERS)
    return (
        layouts.join(counts, "source_workbook", "left")
        .join(samples, "source_workbook", "left")
        .select(
            "source_workbook",
            F.col("header_row").cast("int").alias("header_row"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            columns.alias("columns"),
            F.size(columns).cast("int").alias("column_count"),
            F.filter(required, lambda h: F.array_contains("names", h)).alias("required_present"),
            F.filter(required, lambda h: ~F.array_contains("names", h)).alias("required_missing"),
            filled.alias("fill_counts"),
            F.coalesce(F.col("sample_rows"), F.array().cast("array<map<string,string>>")).alias("sample_rows"),
        )
    )


def strip_text(c: Column) -> Column:
    """White space removed from both ends and runs of it turned into one space
    (every Unicode space, as Python's split)."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), f"{WHITESPACE_CLASS}+", " "))


def dense_headers(grid: DataFrame, scan_rows: int = layout.DENSE_HEADER_SCAN_ROWS) -> DataFrame:
    """The non-empty trimmed values of the earliest row, among the first
    ``scan_rows``, with the most non-empty values ('nan' and 'none' count)."""
    values = grid.where(F.col("physical_row") <= scan_rows).select(
        "source_workbook",
        "physical_row",
        F.filter(F.transform(F.coalesce("cells", F.array().cast("array<string>")), strip_text), lambda x: x != "").alias(
            "values"
        ),
    )
    best = values.groupBy("source_workbook").agg(
        F.max(F.struct(F.size("values").alias("n"), (-F.col("physical_row")).alias("neg_row"), F.col("values"))).alias(
            "b"
        )
    )
    return best.select(
        "source_workbook",
        F.when(F.col("b.n") > 0, F.col("b.values")).otherwise(F.array().cast("array<string>")).alias("data_headers"),
    )


def profile_files(files: DataFrame, data_grid: DataFrame) -> DataFrame:
    """Inventory of spreadsheet files: size in MB, sheet names in order,
    visible and hidden counts, Data-sheet presence, its detected headers and
    extent."""
    workbooks = files.where(F.lower(F.col("file_name")).rlike(r"\.(xlsx|xlsm)$"))
    extent = data_grid.groupBy("source_workbook").agg(
        F.max("physical_row").cast("int").alias("max_row"), F.max(F.size("cells")).cast("int").alias("max_column")
    )
    headers = dense_headers(data_grid)
    sheets = F.coalesce(F.col("sheets"), F.array())
    ordered = F.array_sort(F.transform(sheets, lambda s: F.struct(s["sheet_index"].alias("i"), s["sheet_name"].alias("n"))))
    has_data = F.exists(sheets, lambda s: s["sheet_name"] == layout.DATA_SHEET)
    visible = F.size(F.filter(sheets, lambda s: F.coalesce(s["state"] == "visible", F.lit(False))))
    joined = (
        workbooks.join(extent, workbooks.file_name == extent.source_workbook, "left")
        .drop("source_workbook")
        .join(headers, workbooks.file_name == headers.source_workbook, "left")
    )
    return joined.select(
        "file_id",
        "file_name",
        F.bround(F.col("size_bytes") / F.lit(1048576.0), 2).alias("file_size_mb"),
        F.transform(ordered, lambda s: s["n"]).alias("sheet_names"),
        visible.cast("int").alias("visible_sheet_count"),
        (F.size(sheets) - visible).cast("int").alias("hidden_sheet_count"),
        has_data.alias("has_data_sheet"),
        F.when(has_data, F.coalesce(F.col("data_headers"), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>"))
        .alias("data_headers"),
        F.when(has_data, F.col("max_row")).alias("max_row"),
        F.when(has_data, F.col("max_column")).alias("max_column"),
    )
