"""Helpers shared by the corpus operators: Arrow-batched row functions and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelsync.session import new_run_dir

ARROW_TYPES = {
    "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def batch_of(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    """An Arrow batch of row tuples; ``fields`` maps column names to SQL types."""
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, ARROW_TYPES[kind]) for column, kind in zip(columns, fields.values())],
        names=list(fields))


def map_values(frame: DataFrame, column: str, make: Callable[[], Callable], fields: dict[str, str]) -> DataFrame:
    """Replace ``column`` by the columns ``fields``, computed from its values in Arrow batches.

    ``make`` runs once per task and returns the function that turns one value
    into a tuple. All other columns pass through untouched.
    """
    kept = [field for field in frame.schema.fields if field.name != column]
    schema = StructType(kept + StructType.fromDDL(ddl(fields)).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            new = batch_of([function(value) for value in batch.column(column).to_pylist()], fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in kept] + new.columns,
                names=[field.name for field in kept] + new.schema.names)

    return frame.mapInArrow(run, schema)


def in_slices(rows: Iterable[tuple], fields: dict[str, str], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` of the rows that an iterator yields."""
    pending = []
    for row in rows:
        pending.append(row)
        if len(pending) >= size:
            yield batch_of(pending, fields)
            pending = []
    if pending:
        yield batch_of(pending, fields)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    It cuts the lineage like a reliable checkpoint, survives lost executors,
    and tells the optimizer the size of the table.
    """
    path = new_run_dir(frame.sparkSession, label) + "/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
