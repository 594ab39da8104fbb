"""Small helpers shared by the text operators: Arrow access, word splitting, scratch tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runledger.session import ensure_scratch, new_scratch_dir

#: Maps every byte that is not a digit, an ASCII letter or part of a non-ASCII character to a space.
_TO_PLAIN = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


def byte_values(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow string column."""
    return column.cast(pa.large_binary()).to_pylist()


def packed_texts(batch: pa.RecordBatch, text_col: str) -> list[bytes | None]:
    """The texts of a batch whose column ``row`` holds each input row as a struct."""
    row = batch.column("row")
    return byte_values(row.field(row.type.get_field_index(text_col)))


def with_texts(row: pa.StructArray, text_col: str, texts: list[str | None]) -> pa.StructArray:
    """The packed rows with other texts."""
    at = row.type.get_field_index(text_col)
    fields = [pa.array(texts, row.field(i).type) if i == at else row.field(i) for i in range(row.type.num_fields)]
    return pa.StructArray.from_arrays(fields, fields=list(row.type))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space; a null text has none."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters; a null text has none."""
    return text.lower().translate(_TO_PLAIN).split() if text else []


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def row_and(packed: DataFrame, more: str) -> T.StructType:
    """The schema of the packed rows with further columns, whatever the names inside ``row``."""
    return T.StructType([packed.schema["row"], *T.StructType.fromDDL(more).fields])


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several steps read to the shared scratch folder and read it back.

    This cuts the lineage: losing an executor afterwards costs nothing that was computed before.
    """
    ensure_scratch(spark)
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
