"""Name task output files so that those from failed or superseded attempts can be identified and deleted."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyarrow import fs as arrow_fs
from pyspark import TaskContext


@dataclass(frozen=True)
class PartFiles:
    """The part files of a single write to the directory at ``uri``. Each file name includes its random ``token``."""

    uri: str
    token: str = field(default_factory=lambda: uuid.uuid4().hex[:16], init=False)

    def new_stem(self) -> str:
        """Return a file stem unique to this task attempt. Must be called inside a task. Stems sort by partition."""
        context = TaskContext.get()
        return (
            f"part-{context.partitionId():08d}-{self.token}-{context.taskAttemptId()}"
        )

    def keep_only(self, names: Iterable[str]) -> None:
        """Delete this write's files unless they share a stem with one of ``names``. Other files are not touched."""
        filesystem, directory = arrow_fs.FileSystem.from_uri(self.uri)
        stem_pattern = re.compile(rf"part-\d+-{self.token}-\d+")
        committed_stems = {*map(_stem, names)}
        for file in filesystem.get_file_info(arrow_fs.FileSelector(directory)):
            if (
                stem_pattern.fullmatch(stem := _stem(file.base_name))
                and stem not in committed_stems
            ):
                filesystem.delete_file(file.path)


def _stem(name: str) -> str:
    return name.partition(".")[0]
