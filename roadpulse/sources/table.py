"""Versioned Parquet tables that support appends and upserts alongside concurrent reads.

Overwriting Parquet in place deletes the old files before the new ones exist, so a crash in between loses
data. Instead, every write goes to a new folder and is then committed by writing a small version file.
A version lists folders only for the partitions it changed and references older versions for the rest, so the cost
of a commit or a single-partition read does not grow with the table's write history. Data is never physically deleted;
:meth:`Table.superseded` lists the folders eligible for cleanup.
"""

import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roadpulse.session import configure
from roadpulse.sources.files import Folder
from roadpulse.sources.journal import Journal

# Placeholder partition column, with a constant value, for unpartitioned tables.
_UNPARTITIONED = "whole"


class BatchId(NamedTuple):
    """Identifies one micro-batch of a stream. A batch replayed after a restart keeps the same ID."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:010d}"


class ConcurrentWriteError(RuntimeError):
    """Another job committed an overwrite first. This write was not committed, and the job is safe to retry."""


class _Version(NamedTuple):
    number: int
    folders: dict[str, list[str]]
    listed_in: dict[str, int]
    dropped: list[str]
    last_batches: dict[str, int]
    last_replacement: int


class Table:
    """A snapshot of a table, as of this instance's creation or its latest commit.

    A stream may append while another job overwrites; the appended rows are preserved. If two jobs overwrite
    concurrently, the second to commit fails. No-op writes to an existing table do not create a version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = configure(spark)
        self._folder = Folder(spark, path)
        self._journal = Journal(self._folder, "_versions")
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._loaded = {0: _Version(0, {}, {}, [], {}, 0)}
        self._version = self._load(self._journal.last_number())

    @property
    def exists(self) -> bool:
        """Whether any write, even an empty one, has been committed."""
        return self._version.number > 0

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._version.number

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as strings."""
        return sorted(self._version.listed_in)

    def last_batch(self, stream_id: str) -> int:
        """Return the number of the stream's latest micro-batch that changed the table, or -1 if there is none."""
        return self._version.last_batches.get(stream_id, -1)

    def has(self, batch_id: BatchId) -> bool:
        """Return whether a micro-batch has already been applied."""
        return batch_id.number <= self.last_batch(batch_id.stream)

    def read(
        self, partitions: Iterable[str] | None = None, with_write_id: bool = False
    ) -> DataFrame:
        """Read the given ``partitions``, or all by default. Other partitions are pruned before file listing.

        Sorting by ``write_id`` orders rows by when their writes started.
        """
        folders = self._folders_of(
            self._version, self.partitions if partitions is None else partitions
        )
        schema = StructType(list(self._schema)).add("write_id", "string")
        if folders:
            reader = self._spark.read.schema(schema).option(
                "basePath", self._folder.path
            )
            df = reader.parquet(*[self._folder / name for name in folders])
        else:
            df = (
                self._spark.range(0)
                .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return df.select(schema.names if with_write_id else self._schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``, as strings."""
        return {
            value
            for (value,) in df.select(col(self._partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(self._write(df), None, batch_id)

    def replace_partitions(
        self, df: DataFrame, batch_id: BatchId | None = None, also: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and those listed in ``also``, leaving the rest unchanged."""
        added = self._write(df)
        self._commit(
            added,
            self._folders_of(
                self._version, {*map(_parse_partition_value, added), *also}
            ),
            batch_id,
        )

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, batch_id, also=self.partitions)

    def superseded(self) -> list[str]:
        """Return the folders the table no longer references. Delete them only after active readers finish."""
        versions = (
            self._journal.read(number + 1) for number in range(self._version.number)
        )
        return [
            self._folder / name
            for version in versions
            for name in version["dropped"]
            if self._folder.has(name)
        ]

    def _write(self, df: DataFrame) -> list[str]:
        df = df.select([col(field.name).cast(field.dataType) for field in self._schema])
        # Rebalancing avoids small files while still splitting a large partition across tasks.
        df = (
            df.hint("rebalance", self._partition_by)
            if self._partition_by
            else df.withColumn(_UNPARTITIONED, lit(0))
        )
        write_dir = f"write_id={self._version.number + 1:010d}-{uuid.uuid4().hex}"
        with self._folder.draft() as staging_dir:
            df.write.parquet(
                self._folder / staging_dir,
                partitionBy=self._partition_by or _UNPARTITIONED,
            )
            if partition_dirs := self._folder.names(staging_dir):
                self._folder.publish(staging_dir, write_dir)
        return [f"{write_dir}/{name}" for name in partition_dirs]

    def _commit(
        self,
        added: list[str],
        replaced: Collection[str] | None,
        batch_id: BatchId | None,
    ) -> None:
        dropped, base = set(replaced or ()), self._version
        changed_partitions = sorted({*map(_parse_partition_value, [*added, *dropped])})
        if self.exists and not changed_partitions:
            return
        while (
            replaced is None or base.last_replacement == self._version.last_replacement
        ):
            version_number, folders = base.number + 1, {}
            for name in self._folders_of(base, changed_partitions) + added:
                if name not in dropped:
                    folders.setdefault(_parse_partition_value(name), []).append(name)
            unchanged = {
                partition: base.listed_in[partition]
                for partition in base.listed_in.keys() - changed_partitions
            }
            version = _Version(
                number=version_number,
                folders=folders,
                listed_in=unchanged | dict.fromkeys(folders, version_number),
                dropped=sorted(dropped),
                last_batches=base.last_batches
                | ({batch_id.stream: batch_id.number} if batch_id else {}),
                last_replacement=(
                    base.last_replacement if replaced is None else version_number
                ),
            )
            if self._journal.try_add(version_number, version._asdict()):
                self._version = self._loaded[version_number] = version
                return
            base = self._load(self._journal.last_number())
        raise ConcurrentWriteError(
            f"version {base.last_replacement} of {self._folder.path} replaced rows first"
        )

    def _folders_of(self, version: _Version, partitions: Iterable[str]) -> list[str]:
        existing = sorted(version.listed_in.keys() & set(partitions))
        return [
            name
            for partition in existing
            for name in self._load(version.listed_in[partition]).folders[partition]
        ]

    def _load(self, version_number: int) -> _Version:
        if version_number not in self._loaded:
            self._loaded[version_number] = _Version(
                **self._journal.read(version_number)
            )
        return self._loaded[version_number]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
