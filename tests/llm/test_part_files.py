from types import SimpleNamespace

from pyspark import TaskContext

from daybars.llm.part_files import PartFiles


def test_write_removes_only_its_own_uncommitted_attempts(tmp_path, monkeypatch):
    task_context = SimpleNamespace(
        partitionId=lambda: 0, taskAttemptId=iter([1, 10, 1]).__next__
    )
    monkeypatch.setattr(TaskContext, "get", lambda: task_context)
    current_write = PartFiles(tmp_path.as_uri())
    other_write = PartFiles(tmp_path.as_uri())
    uncommitted_stem = current_write.new_stem()
    committed_stem = current_write.new_stem()
    other_stem = other_write.new_stem()
    expected_files = {
        f"{committed_stem}.tokens",
        f"{committed_stem}.offsets",
        f"{other_stem}.tokens",
        "notes.txt",
    }
    for name in (
        *expected_files,
        f"{uncommitted_stem}.tokens",
        f"{uncommitted_stem}.offsets",
    ):
        (tmp_path / name).touch()
    current_write.keep_only([committed_stem])
    assert {path.name for path in tmp_path.iterdir()} == expected_files
