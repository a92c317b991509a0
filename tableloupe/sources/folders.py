"""File listing and path resolution for local disks, HDFS and object stores."""

import os
import re
import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tableloupe.plans.checkpoints import checkpoint_with_metrics
from tableloupe.plans.small import create_small_df

LISTING_SCHEMA = "file_path string, size_bytes long"

_URI_SCHEME_PATTERN = re.compile(r"[a-z][a-z0-9]+:/")


class DataFile(NamedTuple):
    name: str
    size: int


class Listing(NamedTuple):
    """A ``table`` of folder-relative ``file_path`` and ``size_bytes``, with statistics used to plan reads."""

    table: DataFrame
    n_files: int
    n_bytes: int
    largest: int

    @classmethod
    def of(cls, spark: SparkSession, files: Sequence[DataFile]) -> "Listing":
        sizes = [file.size for file in files]
        return cls(
            create_small_df(spark, files, LISTING_SCHEMA),
            len(sizes),
            sum(sizes),
            max(sizes, default=0),
        )

    @classmethod
    def measured(cls, files: DataFrame) -> "Listing":
        """Build a listing from a DataFrame without collecting its rows to the driver."""
        n_bytes, max_bytes = (
            zeroifnull(agg_func("size_bytes")) for agg_func in (F.sum, F.max)
        )
        table, metrics = checkpoint_with_metrics(
            files, n_files=count("*"), n_bytes=n_bytes, largest=max_bytes
        )
        return cls(table, **metrics)

    def in_session(self, spark: SparkSession) -> "Listing":
        """Return this listing bound to another session of the same Spark application."""
        view = f"listing_{uuid.uuid4().hex}"
        self.table.createGlobalTempView(view)
        table = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
        spark.catalog.dropGlobalTempView(view)
        return self._replace(table=table)


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify ``path`` with Spark's default file system if it has no scheme, so all nodes resolve it the same way."""
    path = os.fspath(path)
    if _URI_SCHEME_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path on {default_fs}, not {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def list_files(
    spark: SparkSession, folder: str | os.PathLike, pattern: str = "*.csv"
) -> list[DataFile]:
    """List a folder's non-hidden files that match a case-sensitive glob pattern, sorted by name. Does not recurse.

    Unlike Spark's own listing, this includes empty files and files whose names start with an underscore.
    """
    return list_files_at_uri(qualify_path(spark, folder), pattern)


def list_files_at_uri(uri: str, pattern: str) -> list[DataFile]:
    """List files like :func:`list_files`, but from a fully qualified URI and without a Spark session."""
    filesystem, root = resolve_filesystem(uri)
    entries = (
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root))
        if entry.is_file
    )
    return sorted(
        DataFile(entry.base_name, entry.size)
        for entry in entries
        if is_data_file(entry.base_name, pattern)
    )


def is_data_file(name: str, pattern: str) -> bool:
    return fnmatchcase(name, pattern) and not name.startswith(".")


def filter_new_files(seen_files: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of ``files`` whose ``file_path`` is not in ``seen_files``."""
    return files.join(seen_files.select("file_path"), "file_path", "left_anti")
