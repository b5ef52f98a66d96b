"""Filesystem operations that the DataFrame reader and writer APIs don't provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest file it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

# By default, Spark launches one task per path when listing a large number of paths.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# With the default open cost of 4 MB, every few dozen small files would get their own task and output file.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(8 << 10)}

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_FORWARDED_SETTINGS_PATTERN = (
    rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join(_S3_OPTIONS)})$|^fs\.viewfs\.mounttable\."
    r"|^dfs\.(nameservices|ha\.namenodes|namenode\.rpc-address|client\.failover\.proxy)"
)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory under ``parent`` and delete it when the context exits."""
    temp_dir = make_temporary_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


class ListedFile(NamedTuple):
    uri: str
    file_bytes: int
    modified_millis: int


def list_hidden_files(spark: SparkSession, pattern: str) -> list[ListedFile]:
    """List the files at or under a path or glob that Spark ignores because their names start with ``_`` or ``.``.

    Hidden directories are not traversed, since they hold in-progress output from other jobs.
    """

    def glob_status(glob: str):
        fs, hadoop_path = _resolve(spark, glob)
        return fs.globStatus(hadoop_path) or ()

    level_glob = qualify(spark, pattern)
    parent, name = level_glob.rsplit("/", 1)
    name_pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern(name)
    statuses = [
        status
        for status in glob_status(f"{parent}/[_.]*")
        if name_pattern.matches(status.getPath().getName())
    ]
    while len(glob_status(level_glob)):
        statuses += glob_status(f"{level_glob}/[_.]*")
        level_glob += "/[^_.]*"
    files = [status for status in statuses if status.isFile()]
    return [
        ListedFile(
            file.getPath().toUri().toString(), file.getLen(), file.getModificationTime()
        )
        for file in files
    ]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"another writer has published {new_path}")


def get_folder_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_last_file(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the text of the last file by name that matches ``pattern``, or None. Intended for small files."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return None
    stream = fs.open(statuses[len(statuses) - 1].getPath())
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, temp_path: str, path: str, text: str
) -> None:
    """Write a small text file to ``temp_path``, then atomically rename it to ``path``, which must not exist."""
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


@dataclass(frozen=True)
class TaskStorageConfig:
    """The session's storage settings for Python tasks, which can't access the JVM and open files through Arrow."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> TaskStorageConfig:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        forwarded_settings = hadoop_conf.getValByRegex(_FORWARDED_SETTINGS_PATTERN)
        return cls(
            {key: hadoop_conf.get(key) for key in forwarded_settings.keySet().toArray()}
        )

    def locate(self, path: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve an absolute Hadoop path to an Arrow filesystem and a path within it."""
        uri = urlsplit(quote(path, safe="/:@"))
        if uri.scheme in ("", "file"):
            return arrow_fs.LocalFileSystem(), unquote(uri.path)
        if uri.scheme in ("s3", "s3a", "s3n"):
            return arrow_fs.S3FileSystem(
                **self.s3_options(uri.netloc)
            ), uri.netloc + unquote(uri.path)
        if uri.scheme in ("hdfs", "viewfs"):
            hdfs = arrow_fs.HadoopFileSystem(
                f"{uri.scheme}://{uri.netloc}", 0, extra_conf=dict(self.settings)
            )
            return hdfs, unquote(uri.path)
        return arrow_fs.FileSystem.from_uri(uri.geturl())

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return the Arrow S3 options for a bucket. Per-bucket settings override global ones."""
        return {
            arrow_option: value
            for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
            for hadoop_key, arrow_option in _S3_OPTIONS.items()
            if (value := self.settings.get(prefix + hadoop_key))
        }
