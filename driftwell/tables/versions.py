"""Version manifests that track which folders make up a table.

Spark writes every change to a new folder. A small, numbered JSON manifest then records the table's schema and folders,
and readers use the latest manifest. Partial output from an interrupted job is therefore never visible, and nothing
is ever overwritten or deleted. If two writers commit concurrently, one of the commits fails.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql.types import StructType

from driftwell.errors import CommitFailedError
from driftwell.files import HadoopFileSystem
from driftwell.operators.schemas import build_schema

# Hidden metadata columns holding each row's load ID and a lower bound on its load time, in epoch milliseconds.
# The names are randomized to avoid collisions with input columns. A table keeps the names it was created with.
LOAD_COLUMN = f"_load_{uuid.uuid4().hex[:12]}"
LOAD_TIME_COLUMN = f"{LOAD_COLUMN}_ms"

_FILE_NAME = "version.json"
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition date in yyyy-MM-dd format, or None for rows with a null date.
type Day = str | None


class BatchId(NamedTuple):
    """A streaming micro-batch ID. Tables record the last committed batch, which makes replays idempotent."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. Version 0 represents the table before its first write.

    `data` lists the data folders, and `history` and `expired` list the load history folders. `day` is the SQL date
    expression the table is partitioned by, if any. `batches` maps each stream to its last committed batch, and
    `added_by` maps each column to the load that added it, where known.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    added_by: dict[str, int] = field(default_factory=dict)
    load_column: str = LOAD_COLUMN
    load_time_column: str = LOAD_TIME_COLUMN
    day: str | None = None
    data: list[str] = field(default_factory=list)
    history: list[str] = field(default_factory=list)
    expired: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return build_schema(self.columns.items())

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus the load metadata columns."""
        return build_schema(
            {
                **self.columns,
                self.load_column: "long",
                self.load_time_column: "long",
            }.items()
        )

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def folders_of(self, days: Collection[Day] | None) -> list[str]:
        """Return the data folders for the given day partitions, or all data folders if `days` is None."""
        if days is None:
            return self.data
        if self.data and self.day is None:
            raise ValueError("The table is not stored by day")
        requested_days = set(days)
        return [
            folder
            for folder in self.data
            if get_partition_day(folder) in requested_days
        ]


def get_partition_day(path: str) -> Day:
    """Parse the partition date from a folder or file path in a day-partitioned table."""
    partition_value = path.rpartition("=")[2].partition("/")[0]
    return None if partition_value == _NULL_DAY_PARTITION else partition_value


class VersionStore:
    """Reads and writes the version manifests of the table in `table_folder`."""

    def __init__(self, fs: HadoopFileSystem, table_folder: str):
        self._files = fs
        self._folder = f"{table_folder}/versions"

    def has(self, number: int) -> bool:
        return self._files.exists(self._path(number))

    def newest(self, before: BatchId | None = None) -> Version:
        """Return the latest version, or the latest that does not include the batch `before`."""
        for number in range(self._newest_number(), 0, -1):
            version = Version(**json.loads(self._files.read_text(self._path(number))))
            if not version.holds(before):
                return version
        return Version()

    def publish(
        self, update_fn: Callable[[Version], Version], batch: BatchId | None
    ) -> None:
        """Apply `update_fn` to the latest version, stage the result and rename it into place as the next version.

        The commit renames a folder because, unlike a file rename, this cannot overwrite another writer's commit.
        """
        latest = self.newest()
        batches = (
            {**latest.batches, batch.stream: batch.number} if batch else latest.batches
        )
        version = replace(update_fn(latest), number=latest.number + 1, batches=batches)
        staging_folder = f"{self._folder}/draft-{uuid.uuid4().hex}"
        manifest_json = json.dumps(asdict(version))
        path = self._path(version.number)
        self._files.write_text(f"{staging_folder}/{_FILE_NAME}", manifest_json)
        self._files.rename(staging_folder, path.removesuffix(f"/{_FILE_NAME}"))
        if not self.has(version.number) or self._files.read_text(path) != manifest_json:
            raise CommitFailedError(f"Another writer is adding to {self._folder}")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on version numbers being contiguous."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda number: not self.has(number),
            )
            - 1
        )

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}/{_FILE_NAME}"
