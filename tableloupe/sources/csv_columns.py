"""Extract typed columns by name from CSV records whose column order varies between files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, transform

from tableloupe.functions import csv_text
from tableloupe.functions.constants import constant_array


class TypedColumns:
    """Expressions that select fields by header name and cast them to bigint, double, boolean or string.

    Names are resolved once per block, not per record. Each column is a separate expression, so a query casts only
    the columns it uses. Set ``all_fit`` to skip validation when every value is already known to match its type.
    """

    def __init__(
        self,
        types: Mapping[str, str],
        missing_tokens: Sequence[str],
        all_fit: bool = False,
    ):
        self._types = dict(types)
        self._missing_tokens = missing_tokens
        self._all_fit = all_fit
        self._texts = {
            name: f"get(split_fields, get(places, {index}))"
            for index, name in enumerate(types)
        }

    @property
    def places(self) -> dict[str, Column]:
        """The column to add to blocks: the zero-based index of each name in ``header``, or -1 if absent."""
        names = constant_array(self._types, "string")
        return {
            "places": transform(
                names, lambda name: (array_position("header", name) - 1).cast("int")
            )
        }

    def convert(self, records: DataFrame) -> DataFrame:
        """Prepare records with ``fields`` and :attr:`places` columns for :meth:`value` and :meth:`is_gap`."""
        # The generator is an optimiser barrier. Catalyst would otherwise inline the split into every column and
        # filter predicate.
        return records.selectExpr("*", "explode(array(fields)) AS split_fields")

    def value(self, name: str) -> Column:
        """Return the field cast to its type, or null if it is missing or invalid for that type."""
        data_type = self._types[name]
        cast_sql = (
            f"try_cast(text AS {data_type})"
            if self._all_fit
            else csv_text.cast_value("text", data_type)
        )
        value_sql = (
            f"if({csv_text.is_gap('text', self._missing_tokens)}, NULL, {cast_sql})"
        )
        # The lambda keeps the casts out of a single generated method, which would soon be too large to JIT-compile.
        return expr(f"transform(array({self._texts[name]}), text -> {value_sql})[0]")

    def is_gap(self, name: str) -> Column:
        return expr(csv_text.is_gap(self._texts[name], self._missing_tokens))
