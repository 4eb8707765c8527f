"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from encore.errors import EncoreError, MissingInputError, SchemaError
from encore.sources.files import Location, escape_path_segment
from encore.sources.scratch import materialize, get_shared_folder, working_tables
from encore.sources.tables import KeyedTable, TenantTable
from tests.compare import collect_sorted


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "org_mnemonic string, id string, value int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return TenantTable(Location(spark, str(tmp_path / "table")))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        Location(spark, str(tmp_path / "keyed")),
        ["org_mnemonic", "id"],
        compact_after=3,
    )


def test_replacing_a_tenant_preserves_other_partitions(table, frame):
    table.replace(
        frame(
            ("A", "x", 1), ("A", "y", 1), ("007", "x", 1), ("", "x", 1), ("a/b", "x", 1)
        )
    )
    table.replace(frame(("A", "z", 2)))
    assert collect_sorted(table.read()) == [
        ("", "x", 1),
        ("007", "x", 1),
        ("A", "z", 2),
        ("a/b", "x", 1),
    ]
    assert table.tenants() == ["", "007", "A", "a/b"]
    assert collect_sorted(table.read(["a/b", "absent"])) == [("a/b", "x", 1)]


def test_empty_replace_clears_covered_tenant_until_rewritten(table, frame):
    table.replace(frame(("A", "x", 1), ("B", "x", 1)))
    table.replace(frame(), covering=["A"])
    assert collect_sorted(table.read()) == [("B", "x", 1)]
    table.replace(frame(("A", "x", 3)), covering=["A"])
    assert collect_sorted(table.read()) == [("A", "x", 3), ("B", "x", 1)]


def test_empty_table_is_readable_but_unwritten_table_raises(table, keyed, frame):
    for unwritten_table in (table, keyed):
        with pytest.raises(MissingInputError):
            unwritten_table.read()
    table.replace(frame())
    assert (table.read().columns, table.read().count()) == (frame().columns, 0)


def test_append_rejects_schema_mismatch(table, frame):
    table.append(frame(("A", "x", 1)))
    with pytest.raises(SchemaError, match="value is string, expected int"):
        table.append(frame(("A", "x", 1)).withColumn("value", F.lit("1")))


def test_latest_upsert_replaces_all_rows_for_its_key(keyed, frame):
    keyed.reset(
        frame(
            ("A", "x", 1), ("A", "x", 2), ("A", None, 3), ("A", None, 3), ("B", "x", 4)
        )
    )
    keyed.upsert(frame(("A", "x", 5), ("A", "y", 6)))
    keyed.upsert(frame(("A", "x", None)))
    expected = [
        ("A", None, 3),
        ("A", None, 3),
        ("A", "x", None),
        ("A", "y", 6),
        ("B", "x", 4),
    ]
    assert (collect_sorted(keyed.read()), keyed.superseded_folders()) == (expected, [])

    keyed.upsert(frame(("A", "x", None)))
    assert collect_sorted(keyed.read()) == expected
    assert [Path(folder).is_dir() for folder in keyed.superseded_folders()] == [
        True
    ] * 3


def test_compaction_rewrites_only_the_tenants_that_changed(keyed, frame):
    def get_snapshot_tenants():
        return [
            TenantTable(version).tenants()
            for version in keyed.folder.versions()
            if "snapshot" in version.name
        ]

    keyed.reset(frame(("A", "x", 1), ("B", "x", 1), ("", "x", 1)))
    for changes_df in (frame(("A", "x", 2)), frame(), frame(("B", "y", 3))):
        keyed.upsert(changes_df)
        keyed.compact()
    assert get_snapshot_tenants() == [["B"], ["A"], ["", "A", "B"]]
    assert collect_sorted(keyed.read()) == [
        ("", "x", 1),
        ("A", "x", 2),
        ("B", "x", 1),
        ("B", "y", 3),
    ]
    assert not any(folder.endswith("snapshot") for folder in keyed.superseded_folders())


@pytest.mark.parametrize("interrupted", ["snapshot", "changes"])
def test_upsert_survives_concurrent_compaction(keyed, frame, monkeypatch, interrupted):
    keyed.reset(frame(("A", "x", 1)))
    keyed.upsert(frame(("A", "y", 2)))
    pending_writes = {
        "snapshot": keyed.compact,
        "changes": lambda: keyed.upsert(frame(("A", "x", 3))),
    }
    first_write = pending_writes.pop(interrupted)
    original_append = TenantTable.append

    def append_after_concurrent_write(table, df):
        table.folder.make_folder()
        if pending_writes:
            pending_writes.popitem()[1]()
        original_append(table, df)

    monkeypatch.setattr(TenantTable, "append", append_after_concurrent_write)
    first_write()
    assert collect_sorted(keyed.read()) == [("A", "x", 3), ("A", "y", 2)]


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables() as store:
        files = [
            Location(spark, path) for path in store(spark.range(3), "test").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_failed_write_leaves_previous_version_readable(keyed, frame):
    keyed.reset(frame(("A", "x", 1)))
    failing_df = frame(("A", "x", 2), ("B", "x", 0)).withColumn(
        "value", (2 / F.col("value")).cast("int")
    )
    for write in (keyed.upsert, keyed.reset):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df)
        assert collect_sorted(keyed.read()) == [("A", "x", 1)]
    keyed.upsert(frame(("A", "x", 3)))
    assert collect_sorted(keyed.read()) == [("A", "x", 3)]


def test_files_without_commit_marker_are_ignored(keyed, frame):
    keyed.reset(frame(("A", "x", 1)))
    frame(("A", "x", 2)).write.partitionBy("org_mnemonic").parquet(
        str(keyed.folder.next_version("snapshot"))
    )
    assert collect_sorted(keyed.read()) == [("A", "x", 1)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_never_falls_back_to_local_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=stub_context
            )
        )
        == "/shared"
    )
    with pytest.raises(EncoreError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_escaped_path_segments_are_unique_and_prevent_traversal():
    segments = [
        escape_path_segment(text) for text in ("", ".", "..", "a/b", "a%2Fb", "*", "%")
    ]
    assert len(set(segments)) == len(segments)
    assert all(segment and not set(segment) & set("./*") for segment in segments)
