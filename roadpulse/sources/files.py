"""File and folder operations through the session's Hadoop FileSystem API."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, md5, xxhash64

from roadpulse.session import configure, scratch_root

SINGLE_WRITER = "spark.roadpulse.singleWriter"

# File systems with atomic put-if-absent: only one concurrent writer can create a given path.
_EXCLUSIVE_SCHEMES = (
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
)


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._conf = spark.conf
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._scheme = self._system.getUri().getScheme()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        """Whether the folder is on the local file system."""
        return self._scheme == "file"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.has(""):
            self._system.mkdirs(self._child(""))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the non-hidden names in a subfolder, sorted. Return an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        child_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subfolder))
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def stamp(self) -> set[tuple[str, int, int]]:
        """Recursively collect each file's path, size and modification time, to detect changes without reading data."""
        file_stats, stack = set(), [self._child("")]
        while stack:
            for status in self._system.listStatus(stack.pop()):
                if status.isDirectory():
                    stack.append(status.getPath())
                else:
                    file_stats.add(
                        (
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return file_stats

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically."""
        with self.draft() as staging_name:
            stream = self._system.create(self._child(staging_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.publish(staging_name, name)

    def claim(self, name: str, text: str) -> None:
        """Like :meth:`write_text`, but guarantee that all but one concurrent writer get a FileExistsError.

        Raise OSError on file systems without this guarantee, unless the session is configured as the single writer.
        """
        if (
            self._scheme not in _EXCLUSIVE_SCHEMES
            and self._conf.get(SINGLE_WRITER, "false") != "true"
        ):
            raise OSError(
                f"{self.path} cannot keep two writers apart; set {SINGLE_WRITER}=true if there is only one"
            )
        self.write_text(name, text)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging name hidden from readers. Unpublished data is deleted on exit."""
        staging_name = f"_drafts/{uuid.uuid4().hex}"
        try:
            yield staging_name
        finally:
            self._system.delete(self._child(staging_name), True)

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or subfolder under its final name. Raise FileExistsError if the target exists."""
        source, target = self._child(staging_name), self._child(name)
        self._system.mkdirs(target.getParent())
        try:
            if self.is_local:
                # Hadoop's local rename overwrites. A hard link never does, nor does a rename onto a non-empty folder.
                source, target = (
                    self._system.pathToFile(path).getPath() for path in (source, target)
                )
                (os.rename if os.path.isdir(source) else os.link)(source, target)
            elif self.has(name) or not self._system.rename(source, target):
                raise OSError(
                    f"could not rename {self / staging_name} to {self / name}"
                )
        except OSError as error:
            if self.has(name):
                raise FileExistsError(f"{self / name} is there already") from error
            raise

    def _child(self, name: str):
        return self._new_path(self / name)


def write_once(folder: Folder, name: str, write_fn: Callable[[str], None]) -> None:
    """Create the subfolder ``name`` from the output of ``write_fn``, unless it already exists.

    ``write_fn`` receives a staging path that is then renamed, so the write is atomic and idempotent.
    """
    if not folder.has(name):
        with folder.draft() as staging_name:
            write_fn(folder / staging_name)
            folder.publish(staging_name, name)


def append_segment(df: DataFrame, path: str, segment: str | None = None) -> None:
    """Write ``df`` as one subfolder of an append-only Parquet folder, unless ``segment`` already exists."""
    write_once(
        Folder(df.sparkSession, path),
        f"segment-{segment or uuid.uuid4().hex}",
        df.write.parquet,
    )


def append_missing(df: DataFrame, path: str) -> None:
    """Append only the rows missing from an append-only folder, so that reruns are idempotent."""
    if Folder(df.sparkSession, path).names():
        df = df.exceptAll(read_files(df.sparkSession, path, df.schema.toDDL()))
    append_segment(df, path)


def content_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent hash of the rows in ``df``, used to detect reruns on the same input."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    return df.agg(md5(concat_ws(":", count("*"), hash_sum))).first()[0]


@contextmanager
def spooled(df: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``df`` as Parquet in the shared folder and delete it on exit. Nothing is cached in memory.

    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_root(spark))
    with folder.draft() as staging_name:
        df.write.parquet(folder / staging_name, partitionBy=partition_by)
        yield spark.read.schema(df.schema).parquet(folder / staging_name)


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    streaming: bool = False,
    **options,
) -> DataFrame:
    """Read a file, or a folder recursively, as a batch or streaming DataFrame."""
    configure(spark)
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
        .load(str(path))
    )
