"""Numbered Parquet datasets that become visible only once committed."""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableloupe.sources.folders import resolve_filesystem, qualify_path

_ATTEMPT_DIR_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}")


class PartStore:
    """A folder of numbered Parquet datasets (parts), each a table version or an appended batch.

    Each write attempt uses a new subfolder and is committed once Spark writes its ``_SUCCESS`` marker. Nothing is
    overwritten or deleted, so committed parts stay readable after any interruption, and a retry simply writes the
    missing part again. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = schema

    def numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return sorted(dict(self._finished()))

    def last_number(self) -> int:
        """Return the highest committed part number, or 0 if there is none."""
        return next(self._finished(), (0, None))[0]

    def write(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Write ``df`` as part ``number`` (default: the next), skipping numbers at or below the last committed one."""
        last_committed = self.last_number()
        number = last_committed + 1 if number is None else number
        if number > last_committed:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                f"{self.folder}/{number:08d}-{uuid.uuid4().hex}",
                partitionBy=list(partition_by) or None,
            )
        return number

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given parts, or all committed parts by default."""
        committed_paths = dict(self._finished())
        return self._read(
            [
                committed_paths[number]
                for number in (committed_paths if numbers is None else numbers)
            ]
        )

    def latest(self) -> DataFrame:
        """Read the latest committed part, which is the current snapshot of a versioned table."""
        return self._read([path for _, path in islice(self._finished(), 1)])

    def _read(self, paths: list[str]) -> DataFrame:
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet")
        return self.spark.read.parquet(*paths)

    def _finished(self) -> Iterator[tuple[int, str]]:
        """Yield the part number and path of each committed attempt, newest first."""
        filesystem, root = resolve_filesystem(self.folder)
        entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
        attempts = [
            (int(match[1]), match[0])
            for entry in entries
            if (match := _ATTEMPT_DIR_PATTERN.fullmatch(entry.base_name))
        ]
        for number, dir_name in sorted(attempts, reverse=True):
            if filesystem.get_file_info(f"{root}/{dir_name}/_SUCCESS").is_file:
                yield number, f"{self.folder}/{dir_name}"
