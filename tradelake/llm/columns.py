"""Columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tradelake.session import scratch_folder

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def with_text_columns(df: DataFrame, text: str, added: str, start: Callable[[], Callable[[list], list[tuple]]], keep_text: bool = True) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from column ``text``.

    ``start`` runs once per task and returns the function that turns a few texts (or
    nulls) into as many tuples of new values. Other columns pass through untouched, the
    text itself only with ``keep_text``; a column of the input that has the name of an
    added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = df.drop(*(name for name in new.names if name.lower() != text.lower()))
    position = [name.lower() for name in kept.columns].index(text.lower())
    passed = [i for i, name in enumerate(kept.columns) if name.lower() not in {n.lower() for n in new.names} and (keep_text or i != position)]
    schema = StructType([kept.schema.fields[i] for i in passed] + new.fields)
    types = [to_arrow_type(field.dataType) for field in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = batch.column(position)
            # A few texts at a time: only the results of a whole batch are held as Python objects.
            found = [row for at in range(0, batch.num_rows, 128) for row in compute(texts.slice(at, 128).to_pylist())]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in passed] + columns, names=schema.names)

    return kept.mapInArrow(run, schema)


def word_count(text: str):
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = scratch_folder(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
