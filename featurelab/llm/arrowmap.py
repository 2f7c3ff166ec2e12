"""Columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_TEXT = "__text"


def with_columns_from_text(docs: DataFrame, text: str, fields: str, prepare: Callable[[], Callable],
                           keep_text: bool = True, as_bytes: bool = True) -> DataFrame:
    """Append the columns ``fields`` (a DDL list), computed from ``text`` batch by batch.

    ``prepare`` runs once in each task and returns a function from one Arrow array of texts to one
    Arrow array for each field. The texts arrive as UTF-8 bytes, or as strings, and null where the
    text is null. Other columns pass through untouched; one that has the name of a new column gives
    way to it. ``keep_text=False`` drops the text, which saves sending it back from Python.
    """
    added = StructType.fromDDL(fields)
    rest = [f for f in docs.schema if f.name not in added.names and (keep_text or f.name != text)]
    source = F.col(f"`{text}`").cast("binary" if as_bytes else "string").alias(_TEXT)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *function(batch.column(0))],
                                             [*batch.schema.names[1:], *added.names])

    schema = StructType([*rest, *(StructField(f.name, f.dataType) for f in added)])
    return docs.select(source, *[F.col(f"`{f.name}`") for f in rest]).mapInArrow(compute, schema)
