"""Columns computed from text columns by Python code, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 500


def text_struct(texts: list[Column], fields: str, compute: Callable[..., dict[str, list]]) -> Column:
    """A struct column with ``fields`` (DDL) computed from text columns; a null text counts as empty.

    ``compute`` takes a few hundred texts of each column and returns one list for each field. Only the texts leave
    the JVM; long batches are cut, so a task holds a few hundred texts at a time.
    """
    kind = T.StructType.fromDDL(fields)
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            parts = []
            for start in range(0, len(columns[0]), ROWS_AT_ONCE):
                values = compute(*([t or "" for t in c.slice(start, ROWS_AT_ONCE).to_pylist()] for c in columns))
                parts.append(pa.StructArray.from_arrays([pa.array(values[f.name], f.type) for f in schema], fields=list(schema)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(schema)))

    return F.arrow_udf(run, kind, F.ArrowUDFType.SCALAR_ITER)(*[t.cast("string") for t in texts])


def with_text_columns(df: DataFrame, text_cols: str | list[str], fields: str, compute: Callable[..., dict[str, list]]) -> DataFrame:
    """``df`` with the columns of ``fields``; a column of ``df`` that has one of these names is replaced."""
    texts = [F.col(f"`{c}`") for c in ([text_cols] if isinstance(text_cols, str) else text_cols)]
    names = T.StructType.fromDDL(fields).fieldNames()
    lower = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in lower]
    made = "_made_from_text"
    out = df.select(*[F.col(f"`{c}`") for c in kept], text_struct(texts, fields, compute).alias(made))
    return out.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"{made}.{n}") for n in names])
