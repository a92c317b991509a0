"""Load hand-edited CSV files against a declared schema, quarantining bad files and records instead of failing."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    format_string,
    lit,
    make_valid_utf8,
    size,
    when,
)

from tableloupe.functions.columns import ColumnError
from tableloupe.sources.csv_columns import TypedColumns
from tableloupe.sources.csv_folder import LINEAGE_COLUMNS, CsvFolder, split_records
from tableloupe.stores.parts import PartStore


@dataclass(frozen=True)
class ValidatedLoad:
    """The two stored outputs of a validated load.

    ``accepted`` holds the lineage and typed columns of the valid records. ``quarantine`` holds ``file_path``,
    ``row_no``, ``status``, ``reason`` and ``content`` for the rest. A rejected file has row number 0 and one row per
    block of its text, with ``start_byte`` giving the block order.
    """

    accepted: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return lineage, ``status`` and accepted values for each rejected file and each record of the other files."""
        rejected = self.quarantine.select(*LINEAGE_COLUMNS, "status").distinct()
        return rejected.unionByName(
            self.accepted.withColumn("status", lit("ok")), allowMissingColumns=True
        )


def validate_and_load(
    folder: CsvFolder,
    types: Mapping[str, str],
    key: str,
    destination: str | os.PathLike,
) -> ValidatedLoad:
    """Validate the files in one pass and write the result to ``destination``, replacing any previous load.

    A file is a 'bad_file' if it is malformed as a whole or its header lacks ``key``. A record gets the first matching
    status among 'too_long' (more fields than the header), 'no_id' (``key`` is missing), 'bad_number' (a field cannot
    be parsed as its declared type) and 'ok'. Undeclared columns are ignored.
    """
    if key not in types:
        raise ColumnError(
            f"The key {key!r} is not among the declared columns {list(types)}"
        )
    validated = _validate_records(folder, types, key).toDF(
        *LINEAGE_COLUMNS, "start_byte", "status", "reason", "content", *types
    )
    routed = validated.withColumn(
        "outcome", when(col("status") == "ok", "accepted").otherwise("quarantine")
    )
    store = PartStore(folder.spark, destination, routed.schema)
    store.write(routed, partition_by=["outcome"])
    stored = store.latest()
    return ValidatedLoad(
        accepted=stored.filter("outcome = 'accepted'").drop(
            "start_byte", "status", "reason", "content", "outcome"
        ),
        quarantine=stored.filter("outcome = 'quarantine'").drop(*types, "outcome"),
    )


def _validate_records(
    folder: CsvFolder, types: Mapping[str, str], key: str
) -> DataFrame:
    columns = TypedColumns(types, folder.missing_tokens)
    missing_key_error = when(~array_contains("header", key), f"its header lacks {key}")
    blocks = folder.blocks.withColumn("flaw", coalesce("flaw", missing_key_error))
    # Treat each block of a bad file as a single record to preserve its raw text.
    is_bad_file = col("flaw").isNotNull()
    raw_records = when(is_bad_file, array(make_valid_utf8("text"))).otherwise(
        col("records")
    )
    records = split_records(
        blocks.withColumns({"records": raw_records, **columns.places})
    )
    rows = columns.convert(records.filter(is_bad_file | (col("row_no") > 0)))

    n_extra_fields = size("fields") - size("header")
    rules = [
        (is_bad_file, "bad_file", col("flaw")),
        (
            n_extra_fields > 0,
            "too_long",
            format_string("%d more fields than the header", n_extra_fields),
        ),
        (columns.is_gap(key), "no_id", lit(f"{key} is missing")),
    ]
    for name, data_type in types.items():
        is_type_mismatch = columns.value(name).isNull() & ~columns.is_gap(name)
        rules.append(
            (is_type_mismatch, "bad_number", lit(f"{name} is not a {data_type}"))
        )
    status = coalesce(
        *(when(condition, status) for condition, status, _ in rules), lit("ok")
    )
    reason = coalesce(*(when(condition, reason) for condition, _, reason in rules))
    is_valid = col("status") == "ok"
    return rows.withColumn("status", status).select(
        "file_path",
        when(is_bad_file, 0).otherwise(col("row_no")),
        when(is_bad_file, col("start")),
        "status",
        when(~is_valid, reason),
        when(~is_valid, col("record")),
        *(when(is_valid, columns.value(name)) for name in types),
    )
