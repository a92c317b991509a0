"""Constant arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, typed even when empty. Sends all values in one JVM call; ``lit`` makes one per value."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
