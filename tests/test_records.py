"""Reading Data sheets and building item records from hand-built grids."""

from __future__ import annotations

from pyspark.sql import functions as F

from grids import BASIC, GATE, HEADERS, VALVES, grid, laid_out
from partcatalog.operators import records as rec
from partcatalog.operators import sheets


def build(spark, g, versions=None):
    _, rows = sheets.read_data_sheets(g)
    return rec.build_records(rows, versions)


def test_repeated_and_blank_headers_and_short_rows(spark):
    g = grid(
        spark,
        "dupes.xlsx",
        [["Part #", "Size", "", "Size", "Description"], ["A1", "small", "x", "large"], ["A2", "s2", "", "l2", "d2", "extra"]],
    )
    layouts, rows = sheets.read_data_sheets(g)
    names = layouts.first().names
    assert names == ["Part #", "Size", "Unnamed Column 3", "Size__1", "Description", "Unnamed Column 6"]
    records = rec.build_records(rows).orderBy("physical_row").collect()
    assert [r.size for r in records] == ["small", "s2"]
    assert records[0].description == "" and records[0].invalid_reason == "blank_description"
    cells = sheets.promoted_cells(g).where(F.col("physical_row") == 3).orderBy("column_position").collect()
    assert [(c.column_name, c.cell_value) for c in cells] == [
        ("Part #", "A2"), ("Size", "s2"), ("Size__1", "l2"), ("Description", "d2"), ("Unnamed Column 6", "extra"),
    ]


def test_exact_copies_count_once(spark):
    g = grid(spark, "valves.xlsx", VALVES)
    assert build(spark, g.unionAll(g)).count() == 4


def test_rows_of_a_long_sheet_are_numbered_in_many_tasks(spark):
    rows = laid_out([{} if i % 7 == 3 else GATE | {"Part #": f"P{i}"} for i in range(300)], BASIC, above=[["Spring edition"]] * 70)
    long_sheet = grid(spark, "long.xlsx", rows)
    # One part of the sheet is there three times.
    g = long_sheet.unionAll(long_sheet.where("physical_row BETWEEN 150 AND 170")).unionAll(long_sheet.where("physical_row = 160"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        _, kept = sheets.read_data_sheets(g, scan_rows=80)
        part, task = F.get("cells", F.lit(0)).alias("part"), F.spark_partition_id().alias("task")
        found = kept.select("physical_row", "source_row_number", part, task).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    parts = [i for i in range(300) if i % 7 != 3]
    expected = [(72 + i, 71 + rank, f"P{i}") for rank, i in enumerate(parts, start=1)]
    assert sorted((r.physical_row, r.source_row_number, r.part) for r in found) == expected
    assert len({r.task for r in found}) > 1


def test_none_and_n_an_part_numbers(spark):
    g = grid(spark, "odd.xlsx", laid_out([GATE | {"Part #": "None"}, GATE | {"Part #": "n an"}], BASIC))
    records = build(spark, g).orderBy("physical_row").collect()
    assert records[0].invalid_reason == "blank_part_number"
    assert records[1].is_valid_candidate == "true" and records[1].part_number_normalized == "NAN"
    rules = {(r.source_row_number, r.rule) for r in rec.validate_records(build(spark, g).drop("physical_row")).collect()}
    assert rules == {("2", "blank_part_number"), ("2", "blank_part_number_normalized"), ("3", "blank_part_number_normalized")}


def test_versions_from_latest_delivery(spark, medium_dir):
    from partcatalog.plans.records import workbook_versions

    versions = {r.source_workbook: r.pricebook_version for r in workbook_versions(spark, medium_dir).collect()}
    resent = [name for name in versions if name.startswith("ja_pricebook_2026_05")]
    assert resent and all(versions[n] for n in resent)


def test_summary_counts_and_top_values(spark):
    records = build(spark, grid(spark, "valves.xlsx", VALVES))
    summary = rec.build_summary(records).first().asDict()
    assert summary == {
        "row_count": 4, "valid_count": 2, "invalid_count": 2, "blank_part_number_count": 0,
        "placeholder_part_number_count": 1, "duplicate_part_number_count": 1,
    }
    top = rec.top_values(records, ["title", "invalid_reason"]).collect()
    assert {(r.column_name, r.value_rank, r.value, r.value_count) for r in top} == {
        ("title", 1, "Valves", 3), ("invalid_reason", 1, "placeholder_part_number", 1), ("invalid_reason", 2, "blank_description", 1),
    }


def test_preview_and_census(spark):
    layouts, rows = sheets.read_data_sheets(grid(spark, "valves.xlsx", VALVES))
    preview = sheets.sheet_previews(layouts, rows).first()
    assert (preview.header_row, preview.row_count) == (3, 4)
    assert preview.columns == ["__source_sheet", "__source_row_number", *HEADERS]
    assert preview.column_count == len(HEADERS) + 2
    assert preview.required_missing == []
    assert {f.column: f.non_empty for f in preview.fill_counts} == {
        "Sheet #": 2, "Section #": 2, "Title": 3, "Description": 3, "Part #": 4, "Complete Assembly Number": 1, "Hole Size": 2,
    }
    assert [sample["Part #"] for sample in preview.sample_rows] == ["vg 20/b", "VG20/B", "tbd", "VG21"]
    census = sheets.header_census(layouts).first()
    assert (census.workbook_count, census.missing_required, census.unknown_headers) == (1, [], ["Remarks"])


def test_duplicate_and_invalid_samples_and_quality_report(spark):
    rows = [GATE | {"Part #": "P-1" if i % 2 else "N/A"} for i in range(7)]
    records = build(spark, grid(spark, "dups.xlsx", laid_out(rows, BASIC)))
    samples = rec.duplicate_part_samples(records, limit=5, examples=2).orderBy("sample_rank", "example_rank").collect()
    assert [(s.sample_rank, s.part_number_normalized, s.context_count, s.example_rank, s.source_row_number) for s in samples] == [
        (1, "N/A", 4, 1, "2"), (1, "N/A", 4, 2, "4"), (2, "P-1", 3, 1, "3"), (2, "P-1", 3, 2, "5"),
    ]
    invalid = rec.invalid_row_samples(records, limit=2).orderBy("sample_rank").collect()
    assert [r.source_row_number for r in invalid] == ["2", "4"]
    report = {(r.section, r.name): r.entry_count for r in rec.quality_report(records.drop("physical_row")).collect()
              if r.section == "metric"}
    assert report[("metric", "row_count")] == 7 and report[("metric", "valid_count")] == 3
    assert report[("metric", "unique_valid_part_numbers")] == 1 and report[("metric", "duplicate_valid_part_numbers")] == 2


def test_build_outputs_written(spark, small_dir, scratch):
    import os

    from partcatalog.plans.records import build_item_records
    from partcatalog.sources.files import read_records_csv

    out = os.path.join(scratch, "build")
    records = build_item_records(spark, small_dir, output_dir=out)
    back = read_records_csv(spark, os.path.join(out, "records"))
    assert back.count() == records.count()
    summary = spark.read.json(os.path.join(out, "summary")).first()
    assert summary["row_count"] == records.count()
    assert len(summary["sample_records"]) == min(10, records.count())
    assert sum(r["record_count"] for r in summary["invalid_reason_counts"]) == summary["invalid_count"]


def test_row_numbers_across_buckets(spark, monkeypatch):
    from partcatalog.functions import ordering

    monkeypatch.setattr(ordering, "BUCKET_ROWS", 4)
    rows = [["Sheet #", "Section #", "Title", "Description", "Part #"]]
    for n in range(2, 40):
        rows.append([] if n % 7 == 0 else ["1", "1", "T", f"D{n}", f"P{n}"])
    g = grid(spark, "long.xlsx", rows)
    got = [(r.physical_row, r.source_row_number) for r in build(spark, g.unionAll(g)).orderBy("physical_row").collect()]
    kept = [n for n in range(2, 40) if n % 7 != 0]
    assert got == [(n, str(1 + i + 1)) for i, n in enumerate(kept)]


def test_row_numbers_hold_digits_only(spark):
    records = build(spark, grid(spark, "valves.xlsx", VALVES)).drop("physical_row").where("source_row_number = '4'")
    for number, rules in (("12", set()), ("12\n", {"bad_row_number"}), ("", {"bad_row_number"}), ("1.0", {"bad_row_number"})):
        broken = rec.validate_records(records.withColumn("source_row_number", F.lit(number)))
        assert {r.rule for r in broken.collect()} == rules


def test_profile_of_delivered_workbooks(spark):
    files = spark.createDataFrame(
        [
            (1, "valves.xlsx", 1572864, [("Old", 1, "hidden"), ("Data", 0, "visible")]),
            (2, "VALVES.XLSM", 10, [("Data (old)", 0, "veryHidden")]),
            (3, "valves.csv", 10, []),
            (4, "~$valves.xlsx", 0, []),
        ],
        "file_id bigint, file_name string, size_bytes bigint, sheets array<struct<sheet_name:string,sheet_index:int,state:string>>",
    )
    found = {r.file_id: r for r in sheets.profile_files(files, grid(spark, "valves.xlsx", VALVES)).collect()}
    assert set(found) == {1, 2, 4}
    first = found[1]
    assert (first.file_size_mb, first.sheet_names, first.visible_sheet_count, first.hidden_sheet_count) == (1.5, ["Data", "Old"], 1, 1)
    assert (first.has_data_sheet, first.data_headers, first.max_row, first.max_column) == (True, HEADERS, 8, len(HEADERS))
    assert (found[2].has_data_sheet, found[2].data_headers, found[2].max_row, found[2].hidden_sheet_count) == (False, [], None, 1)
