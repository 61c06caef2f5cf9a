"""Encode texts with a byte-level BPE vocabulary, reusing the tokens of shared chunks.

Texts are cut where a rolling hash of the last bytes hits a fixed pattern, so
equal passages are cut alike wherever they stand, and a chunk that several
documents share is encoded once per task. A cut can fall inside a word, where a
chunk's own tokens would be wrong. So only the tokens between the first and the
last word end of a chunk are reused, on which all contexts agree, and every
join is encoded again over the window that reaches from the last agreed point
before it to the first one after it. The result equals encoding the text whole.
"""

from __future__ import annotations

import base64
import re
from collections import OrderedDict
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from reelsync.llm.frames import map_values

#: How the vocabulary splits text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
WINDOW = 16
#: Chunks have about 2**CUT_BITS bytes.
CUT_BITS = 10
MULTIPLIER = 0x9E3779B97F4A7C15


def cut_points(data: bytes) -> list[int]:
    """Offsets at which the hash of the WINDOW bytes before them ends in CUT_BITS zeros, and the end."""
    if len(data) <= WINDOW:
        return [len(data)]
    hashes, width, factor = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1, MULTIPLIER
    while width < WINDOW:  # from the hash of `width` bytes to that of twice as many
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    cuts = np.flatnonzero((hashes * np.uint64(MULTIPLIER)) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    return [*(cut for cut in cuts.tolist() if cut < len(data)), len(data)]


#: A word end: text before it and from it on splits into tokens independently.
WORD_END = re.compile(rb"[!-~](?=[ \n])")


def last_word_end(data: bytes, start: int, end: int) -> int:
    """The last word end between two offsets, or ``start``; looks at ever longer tails, so the time stays in proportion."""
    size = 64
    while True:
        low, found = max(start, end - size), None
        for found in WORD_END.finditer(data, low, end):
            pass
        if found or low == start:
            return found.end() if found else start
        size *= 4


class Codec:
    """A vocabulary of token ranks with a memory of encoded chunks of at most ``memory`` bytes."""

    def __init__(self, ranks: bytes, memory: int = 64_000_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges,
                                          special_tokens={END_OF_TEXT: max(merges.values()) + 1})
        self.memory, self.held = memory, 0
        self.known: OrderedDict[bytes, bytes] = OrderedDict()

    def encode_whole(self, data: bytes) -> bytes:
        """Token ids of a text without reuse, as little-endian unsigned 32-bit integers."""
        return self.encoding.encode_to_numpy(data.decode("utf-8"), allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The same ids, put together from the tokens of shared chunks; none for a null text."""
        data = (text or "").encode("utf-8")
        parts, start, done = [], 0, 0
        for cut in cut_points(data):
            first = WORD_END.search(data, start, cut)
            if first:
                last = last_word_end(data, first.end(), cut)
                parts.append(self.encode_whole(data[done:first.end()]))
                parts.append(self.shared(data[first.end():last]))
                done = last
            start = cut
        parts.append(self.encode_whole(data[done:]))
        return b"".join(parts)

    def shared(self, chunk: bytes) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self.known[chunk] = self.encode_whole(chunk)
            self.held += len(chunk) + len(ids)
            while self.held > self.memory:
                self.held -= sum(map(len, self.known.popitem(last=False)))
        return ids

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode(np.frombuffer(ids, "<u4").tolist())


def encode_documents(documents: DataFrame, ranks_file: str, decoded: bool = False) -> DataFrame:
    """Replace text by ids (token ids as packed little-endian unsigned 32-bit integers).

    ``ranks_file`` lists the vocabulary as base64 tokens with their ranks; it is
    read on the driver and sent to the tasks (about 1 MB). With ``decoded``, a
    column of that name holds the text that the ids stand for. Null and empty
    texts have no ids; repeated rows and all other columns are kept, and an empty
    table gives an empty result.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def make():
        codec = Codec(ranks.value)

        def run(text: str | None) -> tuple:
            ids = codec.encode(text)
            return (ids, codec.decode(ids)) if decoded else (ids,)

        return run

    fields = {"ids": "binary", "decoded": "string"} if decoded else {"ids": "binary"}
    return map_values(documents, "text", make, fields)
