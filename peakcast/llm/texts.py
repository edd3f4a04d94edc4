"""Helpers shared by the text operators: byte words and Arrow batches.

A word is a run of ``[^\\x20\\x09-\\x0D]``.  Only A-Z are lower-cased, so both
rules work on UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` know ASCII alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Java and Python pattern of what separates words.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def lower_words(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The column's strings as bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def map_texts(df: DataFrame, columns: list[str], schema: str,
              rows: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]) -> DataFrame:
    """Apply ``rows`` to every Arrow batch of the named columns alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows(batch)

    return df.select(*columns).mapInArrow(run, schema)


def text_column(df: DataFrame, name: str = "text") -> DataFrame:
    """``df`` with a null text read as an empty one."""
    return df.withColumn(name, F.coalesce(F.col(name).cast("string"), F.lit("")))
