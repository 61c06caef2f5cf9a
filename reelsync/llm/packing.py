"""Pack token ids into training sequences that need no padding and never cross documents.

Each document is cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one piece for each binary digit of the rest. Every
piece is a sequence of its own. Sequences of equal length are stored together,
so a training batch is read from one bucket and has one shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import ddl, in_slices
from reelsync.llm.tokens import Codec
from reelsync.session import new_run_dir

PIECE = {"doc_id": "bigint", "start": "bigint", "length": "bigint", "doc_tokens": "bigint", "ids": "binary"}
ID_BYTES = 4


def binary_pieces(count: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``count`` ids, longest first."""
    start, length = 0, longest
    while start < count:
        while length > count - start:
            length //= 2
        yield start, length
        start += length


def cut_documents(documents: DataFrame, ranks_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start (ids before it), length, doc_tokens and its packed ids.

    ``longest`` is a power of two. ``end_id`` follows the ids of every document,
    so null and empty texts have one piece of one id. Repeated rows are cut each
    on their own; columns other than doc_id and text are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = codec.encode_whole((text.as_py() or "").encode()) + end_id.to_bytes(ID_BYTES, "little")
                    count = len(ids) // ID_BYTES
                    for start, length in binary_pieces(count, longest):
                        yield doc_id, start, length, count, ids[ID_BYTES * start:ID_BYTES * (start + length)]

        yield from in_slices(pieces(), PIECE, size=2_000)

    return documents.select("doc_id", "text").mapInArrow(run, ddl(PIECE))


def store_sequences(pieces: DataFrame, path: str | None = None) -> DataFrame:
    """Write the pieces with a sequence_id each, in one folder per length, and read them back.

    Pieces of a length are brought together in files of even size, however many
    there are of it. Without a path, a new folder of the shared work folder is used.
    """
    path = path or new_run_dir(pieces.sparkSession, "sequences") + "/table"
    numbered = pieces.hint("rebalance", "length").withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.write.partitionBy("length").parquet(path, compression="zstd")
    return pieces.sparkSession.read.schema(numbered.schema).parquet(path)
