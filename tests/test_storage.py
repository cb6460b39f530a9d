"""Tests for staged output, snapshots and the shared folder."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from orderhouse.storage.drafts import StagedOutput
from orderhouse.storage.files import Folder
from orderhouse.storage.snapshots import SnapshotFolder
from orderhouse.storage.workspace import get_shared_folder, stage
from tests.support import read_text_lines, collect_tuples


def test_staged_output_is_hidden_until_published_and_archives_previous_output(
    spark, tmp_path
):
    def stage_text(text):
        staged = StagedOutput(spark, str(tmp_path))
        Folder(spark, staged / "result").write_text("file", f"{text}\n")
        return staged

    stage_text("first").publish("result")
    second = stage_text("second")
    assert read_text_lines(tmp_path) == ["first"]
    second.publish("result")
    assert read_text_lines(tmp_path) == ["second"]
    assert read_text_lines(tmp_path / "_superseded") == ["first"]


def test_publish_is_atomic_and_old_snapshots_stay_readable(spark, tmp_path):
    snapshots = SnapshotFolder(spark, str(tmp_path))
    first = snapshots.publish(
        snapshots.write({"a": spark.range(1), "b": spark.range(1)}), None
    )
    unpublished_tables = snapshots.write({"a": spark.range(2), "b": spark.range(2)})
    assert snapshots.latest() == first
    snapshots.publish(unpublished_tables, after=first, why="test")
    latest = snapshots.latest()
    assert (latest.number, latest.notes) == (2, {"why": "test"})
    assert (latest["a"].count(), latest["b"].count(), collect_tuples(first["a"])) == (
        2,
        2,
        [(0,)],
    )


def test_second_writer_fails_on_publish_conflict(spark, tmp_path):
    snapshots = SnapshotFolder(spark, str(tmp_path))
    snapshots.publish({}, after=None, writer="fast")
    with pytest.raises(FileExistsError):
        snapshots.publish({}, after=None, writer="slow")
    assert snapshots.latest().notes == {"writer": "fast"}


def test_stage_writes_to_session_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert all(folder in path for path in stage(spark.range(3), "test").inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
