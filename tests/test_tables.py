"""Tests that warehouse tables expose only committed data and handle retries and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from eventloom.sources import tables
from eventloom.sources.files import Folder
from eventloom.sources.scratch import briefly_staged, scratch_path
from eventloom.sources.tables import AppendTable, StateTable
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "key int, value string"


def list_input_files(table):
    return [file.replace("file://", "file:") for file in table.read().inputFiles()]


def refuse(_path):
    raise OSError("stopped before the commit")


def test_appends_accumulate_and_can_be_read_by_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    for key in (1, 2, 3):
        table.append(make_df(spark, [(key, "a")], SCHEMA))
    assert collect_sorted_tuples(table.read(), "key") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(table.read(after=1, through=2), "key") == [(2,)]


def test_opening_table_reads_few_commit_markers(spark, tmp_path, monkeypatch):
    writer, reader = (AppendTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for version in range(50):
        writer._record(version, tables.Commit(token=str(version)))
        if version % 7 == 0:
            assert reader.version() == version + 1
    read_calls = []
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    commits = AppendTable(spark, str(tmp_path), SCHEMA).commits()
    assert [commit.token for commit in commits] == list(map(str, range(50))) and len(
        read_calls
    ) == 3
    assert reader.commits() == commits


def test_append_with_same_token_is_idempotent(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(
        make_df(spark, [(1, "a")], SCHEMA), "batch"
    )
    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(
        reopened.append(make_df(spark, [(2, "b")], SCHEMA), "batch")
    ) == [(1, "a")]
    assert collect_sorted_tuples(reopened.read()) == [(1, "a")]
    assert (reopened.version_before("batch"), reopened.version_before("next")) == (0, 1)


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(OSError, match="stopped"):
        StateTable(spark, str(tmp_path), SCHEMA, before_commit=refuse).replace(
            make_df(spark, [(1, "half")], SCHEMA)
        )
    assert len(list(tmp_path.glob("batch=*"))) == 2
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2, "new")], SCHEMA))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "old")], [(2, "new")])
    assert len(table.unused_folders()) == 2
    assert not any(
        file.startswith(tuple(table.unused_folders()))
        for file in list_input_files(table)
    )


def test_concurrent_writer_that_commits_second_fails(spark, tmp_path):
    def commit_concurrent_write(_path):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, [(1, "fast")], SCHEMA)
        )

    slow_writer = AppendTable(
        spark, str(tmp_path), SCHEMA, before_commit=commit_concurrent_write
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(make_df(spark, [(1, "slow")], SCHEMA))
    assert collect_sorted_tuples(slow_writer.read()) == [(1, "fast")]


def test_append_with_stale_version_is_rejected(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [(1, "a")], SCHEMA)
    table.append(df, version=0)
    with pytest.raises(FileExistsError):
        table.append(df, version=0)
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_merges_insert_update_delete_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", 3)
    table = StateTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_df(spark, [(1, "a"), (2, "a"), (3, "a")], SCHEMA))
    steps = [
        (
            [(1, None, False), (2, None, True), (4, "b", None)],
            [(1, None), (3, "a"), (4, "b")],
        ),
        ([(2, "c", False), (4, None, True)], [(1, None), (2, "c"), (3, "a")]),
        ([(3, None, True)], [(1, None), (2, "c")]),
    ]
    for version, (changes, expected) in enumerate(steps, 1):
        table.merge(make_df(spark, changes, f"{SCHEMA}, _deleted boolean"), version)
        assert (collect_sorted_tuples(table.read()), table.source_version()) == (
            expected,
            version,
        )
    assert table.commits()[-1].replaces


def test_attached_data_is_read_in_place_and_not_modified(spark, tmp_path):
    make_df(spark, [(1, "a")], SCHEMA).write.parquet(str(tmp_path / "history"))
    files_before = sorted((tmp_path / "history").iterdir())
    table = AppendTable(spark, str(tmp_path / "table"), f"{SCHEMA}, origin string")
    table.attach(str(tmp_path / "history"))
    table.append(make_df(spark, [(2, "b", "feed")], f"{SCHEMA}, origin string"))
    assert collect_sorted_tuples(table.read()) == [(1, "a", None), (2, "b", "feed")]
    assert sorted((tmp_path / "history").iterdir()) == files_before
    with pytest.raises(ValueError, match="only a new table"):
        table.attach(str(tmp_path / "history"))


def test_scratch_data_is_staged_in_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with briefly_staged(spark.range(3), "brief") as staged_df:
        assert staged_df.count() == 3
        assert list(checkpoint_dir.glob("*/*/brief-*"))
    assert not list(checkpoint_dir.glob("*/*/brief-*"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "anything")
