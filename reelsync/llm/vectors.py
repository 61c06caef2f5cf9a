"""Embedding vectors as whole numbers, so that sums, products and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Squared distances of vectors of up to 128 components within this limit fit into 64 bits.
LARGEST = 1 << 27


def whole_vectors(frame: DataFrame, scale: int, column: str = "embedding", length: int | None = None) -> DataFrame:
    """Replace each component x of a vector column by floor(scale * x), with x as double.

    Rows whose vector is null, has a null or non-finite component, or another
    length than ``length`` (where given) are left out; other columns are kept.
    Components beyond ``LARGEST`` raise an error, as nothing exact follows from them.
    """
    schema = StructType([StructField(column, ArrayType(IntegerType())) if field.name == column else field
                         for field in frame.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            wrong, ends = np.append(0, np.cumsum(~np.isfinite(values))), np.cumsum(sizes)
            keep = lists.is_valid().to_numpy(zero_copy_only=False) & (wrong[ends] == wrong[ends - sizes])
            if length is not None:
                keep &= sizes == length
            whole = np.floor(scale * values[np.repeat(keep, sizes)])
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"a component of {column} is beyond {LARGEST} / {scale}")
            offsets = np.append(0, np.cumsum(sizes[keep])).astype(np.int32)
            kept = batch.filter(pa.array(keep))
            vectors = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [vectors if name == column else kept.column(name) for name in schema.names], names=schema.names)

    return frame.mapInArrow(run, schema)


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """A row of ``width`` whole numbers per vector; missing components are 0, further ones left out."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    inside = np.arange(max(sizes.max(), width)) < sizes[:, None]
    out = np.zeros(inside.shape, values.dtype)
    out[inside] = values
    return out[:, :width]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, in the fastest number type that holds them."""
    most = left.shape[1] * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T
