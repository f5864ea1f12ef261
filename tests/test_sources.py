from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.operators.columns import prepare
from holdfast.plans import expected_sql, storage
from holdfast.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    MergeSummary,
    CompactedTable,
)
from holdfast.sources.exports import load_exports
from holdfast.sources.files import Folder
from holdfast.sources.formats import check_storage, read_folder, overwrite_folder
from holdfast.workspace import small_table
from tests.support import assert_matches_sql, assert_rows, session_settings

# Synthetic strings that often fail to round-trip through file formats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "null",
    "\\N",
    "NaN",
    '"',
    '""',
    'a,"b"',
    "back\\",
    '\\"',
    "#x",
    "\t",
    "💳",
]
EDGE_CASE_TEXTS += [
    "two\nlines",
    "\n",
    "a\r\nb",
    "a\rb",
    "end\r",
    "\ufeffmark",
    "nul\x00byte",
    "long " * 6_000,
]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_overwrite_folder_round_trips_values(spark, folder, file_format):
    numbers = [float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, None]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    rows = [
        (
            text,
            n,
            numbers[n % 5],
            timestamps[n % 3],
            Decimal("-123456789.01"),
            date(2021, 1, 1),
            n % 2 == 0,
            text,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "head string, id int, x double, at timestamp_ntz, due decimal(11,2), day date, flag boolean, tail string"
    df = small_table(spark, [*rows, (None,) * 8], schema)
    overwrite_folder(df.union(df), folder.path, file_format)
    assert_rows(overwrite_folder(df, folder.path, file_format), [*rows, (None,) * 8])


def test_overwrite_folder_refuses_to_replace_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite_folder(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "output")
    overwrite_folder(spark.range(3), path)
    with pytest.raises(Exception, match="stop"):
        overwrite_folder(
            spark.range(9).select(F.expr("if(id < 8, id, raise_error('stop')) AS id")),
            path,
        )
    assert [file.name for file in tmp_path.iterdir()] == ["output"]
    assert_rows(
        overwrite_folder(read_folder(spark, path).filter("id > 0"), path), [(1,), (2,)]
    )


def test_storage_check_is_repeatable_and_csv_requires_schema(spark, folder):
    assert [check_storage(spark, folder.path), check_storage(spark, folder.path)] == [
        1_000,
        1_000,
    ]
    with pytest.raises(ValueError, match="declared schema"):
        read_folder(spark, folder.path, "csv")


def test_load_exports_accepts_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid_cases = {
        "1,2024-03-10 02:30:00,12.50,plain": (
            1,
            datetime(2024, 3, 10, 2, 30),
            Decimal("12.50"),
            "plain",
        ),
        '"2","","7","a ""b"", c"': (2, None, Decimal("7.00"), 'a "b", c'),
        "3,,-.5, null ": (3, None, Decimal("-0.50"), " null "),
        '4,,1.100,""': (4, None, Decimal("1.10"), None),
        '5,,,5" back\\': (5, None, None, '5" back\\'),
        "6,,,": (6, None, None, None),
    }
    # Synthetic, deliberately malformed lines.
    invalid = [
        "7,,",
        "7,,,,",
        ",,,no id",
        "x,,,",
        " 7,,,",
        "7.0,,,",
        "99999999999,,,",
        "7,2024-02-30 00:00:00,,",
    ]
    invalid += [
        "7,2024-03-09,,",
        "7,2024-03-09 24:00:00,,",
        "7,,waived,",
        "7,,1.005,",
        '7,,"1,5",',
        "7,,1000,",
        "7,,.,",
    ]
    invalid += ['7,,,"open', '7,,,"a"b', "# resumed " + "." * 50_000]
    (tmp_path / "in/file_id=8").mkdir(parents=True)
    lines = [
        "0,,,a header that looks like data",
        *valid_cases,
        "",
        *invalid,
        *valid_cases,
    ]
    (tmp_path / "in/file_id=8/export.csv").write_text(
        "\n".join(lines), encoding="utf-8"
    )

    schema = "id int not null, at timestamp_ntz, amount decimal(5,2), note string"
    exports = load_exports(
        spark, str(tmp_path / "in"), schema, str(tmp_path / "out"), "file_id bigint"
    )
    assert_rows(exports.accepted, [(8, *row) for row in valid_cases.values()] * 2)
    assert_rows(
        exports.quarantined.select(F.col("file").endswith("export.csv"), "line_text"),
        [(True, line) for line in invalid],
    )


def test_load_exports_skips_only_headers_and_empty_lines(spark, tmp_path):
    files = {
        "a": ["", "1,x", "   ", "", "\t", "1,x"],
        "b": ["2,y"] * 500,
        "c": ["only a header"],
        "d": [],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / f"in/{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 600,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        exports = load_exports(
            spark,
            str(tmp_path / "in"),
            "id int not null, note string",
            str(tmp_path / "out"),
        )
    assert_rows(exports.accepted, [(1, "x")] * 2 + [(2, "y")] * 499)
    assert_rows(exports.quarantined.select("line_text"), [("   ",), ("\t",)])
    n_headers, n_empty = 3, 1
    assert (
        exports.accepted.count() + exports.quarantined.count() + n_headers + n_empty
        == sum(map(len, files.values()))
    )


def test_compacted_table_search_scans_few_folders_without_listing(
    spark, folder, monkeypatch
):
    table = CompactedTable(folder, "id bigint", ["id"])
    folder_counts = []
    table.append(0, spark.range(1))
    monkeypatch.setattr(Folder, "names", None)
    for batch_id in range(1, 300):
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        if batch_id % 12 == 11:
            folder_counts.append(
                len({Path(file).parent for file in table.search().inputFiles()})
            )
    assert max(folder_counts) <= 24
    monkeypatch.undo()
    for df in (
        CompactedTable(folder, "id bigint", ["id"]).search().drop("batch"),
        table.read(),
    ):
        assert_rows(df, [(batch_id,) for batch_id in range(300)])


def test_append_table_is_idempotent_per_batch(spark, folder):
    table = AppendTable(folder, "id bigint")
    assert table.read().isEmpty()
    for batch_id, row_count in ((0, 2), (0, 5), (1, 0), (2, 1)):
        table.append(batch_id, spark.range(row_count))
    assert_rows(table.read(), [(0,), (1,), (0,)])


@pytest.mark.parametrize("fan_in", [2, 50])
def test_merge_keeps_latest_version_per_key(spark, folder, either_size, fan_in):
    schema = "minutes int, key string, version int"
    table = KeyedTable(
        folder, schema, ["key"], ["version"], totals=["minutes"], fan_in=fan_in
    )
    batches = [
        ([], (0, 0, 0, 0, 0, 0)),
        ([(10, "a", 1), (20, "a", 2), (20, "a", 2), (5, "b", 1)], (2, 0, 0, 2, 2, 25)),
        ([(99, "a", 1), (None, "b", 2), (1, "", 1)], (1, 1, 1, 3, 4, 21)),
        ([], (0, 0, 0, 3, 4, 21)),
        ([(7, "b", 3), (1, "", 1)], (0, 1, 1, 3, 5, 28)),
    ]
    for batch_id, (rows, (*counts, minutes)) in enumerate(batches):
        for _ in range(2):
            assert table.merge(
                batch_id, small_table(spark, rows, schema)
            ) == MergeSummary(*counts, {"minutes": minutes})
    assert_rows(table.read(), [(20, "a", 2), (7, "b", 3), (1, "", 1)])
    assert (folder / "changes_sorted/level1").names() == (
        ["batch=1", "batch=3"] if fan_in == 2 else []
    )


def test_failed_merge_leaves_table_unchanged(spark, folder):
    table = KeyedTable(folder, "id bigint, value bigint", ["id"])
    table.merge(5, spark.range(2).withColumn("value", F.col("id")))
    failing_df = spark.range(9).withColumn(
        "value",
        F.when(F.col("id") < 8, F.col("id") + 9).otherwise(F.raise_error("stop")),
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(6, failing_df)
    assert_rows(table.read(), [(0, 0), (1, 1)])
    table.merge(6, spark.range(1).withColumn("value", F.col("id") + 9))
    assert_rows(table.read(), [(0, 9), (1, 1)])
    with pytest.raises(ValueError, match="older than"):
        table.merge(1, failing_df)


def test_feature_table_upsert_resumes_without_rewriting_files(
    spark, tiny_tables, folder
):
    assert (
        storage.upsert_feature_table(
            spark, tiny_tables, folder.path, storage.USAGE_LOADS[:2]
        ).count()
        == 2
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(folder.path).rglob("*.parquet")
    }
    report_df = storage.upsert_feature_table(spark, tiny_tables, folder.path)
    assert_matches_sql(report_df, tiny_tables, expected_sql("upsert_feature_table"))
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}
