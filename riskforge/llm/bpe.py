"""Byte-level BPE by prefix dynamic programming, and its inverse.

A token sequence is the BPE encoding of its bytes exactly if every two
neighbours are: merging the bytes of such a pair gives that pair back. So each
prefix of a piece of text has one valid last token, found from the last tokens
of shorter prefixes. The table of last tokens makes appends exact without
re-encoding, and an edit only recomputes the prefixes from the edit on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.bytetext import slices

_MOST_PIECES = 1_000_000
# Bytes of a piece of which only the prefixes that its encoding depends on are looked at, one within the other.
_SHORT = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: base64 bytes and rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class PrefixEncoder:
    """Encodes pieces of text by ranks; ``decode`` gives the bytes back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.reachable: dict[int, bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Tokens of a short byte string by the merge rule itself: lowest rank first, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, token: int) -> bool:
        """Whether merging a token's bytes yields the token."""
        if token not in self.reachable:
            self.reachable[token] = self.merged(self.bytes_of[token]) == [self.bytes_of[token]]
        return self.reachable[token]

    def _follows(self, last: int, token: int) -> bool:
        """Whether merging the bytes of two tokens in a row yields these two."""
        known = self.pairs.get((last, token))
        if known is None:
            a, b = self.bytes_of[last], self.bytes_of[token]
            known = self.merged(a + b) == [a, b]
            if len(self.pairs) < 4 * _MOST_PIECES:
                self.pairs[last, token] = known
        return known

    def extend(self, piece: bytes, last: list[int], upto: int | None = None) -> list[int]:
        """Last tokens of all prefixes of ``piece``, given those of the first ``len(last)`` ones.

        ``last`` may come from a text with the same first bytes: keep the entries
        before an edit and extend them over what follows.
        """
        ranks, longest = self.ranks, self.longest
        for end in range(len(last) + 1, (len(piece) if upto is None else upto) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks.get(piece[start:end])
                if token is not None and (self._follows(last[start - 1], token) if start else self._stands(token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no rank for byte {piece[end - 1]}")
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding, read backwards from the last tokens of the prefixes."""
        out, at = [], len(last)
        while at:
            out.append(last[at - 1])
            at -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        token = self.ranks.get(piece)
        if token is not None:  # a piece with a token of its own is never merged from parts
            return [token]
        if len(piece) > _SHORT:
            return self.tokens(self.extend(piece, []))
        last, out, at = {}, [], len(piece)
        self._last(piece, at, last)
        while at:
            out.append(last[at])
            at -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def _last(self, piece: bytes, end: int, last: dict[int, int]) -> int:
        """Last token of the first ``end`` bytes. ``last`` gets it, and those of the shorter prefixes that it depends on."""
        ranks = self.ranks
        for start in range(max(0, end - self.longest), end):
            token = ranks.get(piece[start:end])
            if token is None:
                continue
            if start:
                before = last.get(start)
                if before is None:
                    before = self._last(piece, start, last)
                fits = self.pairs.get((before, token))
                if fits is None:
                    fits = self._follows(before, token)
            else:
                fits = self._stands(token)
            if fits:
                last[end] = token
                return token
        raise ValueError(f"no rank for byte {piece[end - 1]}")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class TextEncoder(dict):
    """Encodes texts piece by piece; the first pieces seen are kept."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        super().__init__()
        self.encoder = PrefixEncoder(ranks)
        self.find = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoder.encode(piece.encode()), dtype="<u4").tobytes()
        if len(self) < _MOST_PIECES:
            self[piece] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.find(text)))


_encoders: dict[int, TextEncoder] = {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_tokens, ids and the bytes that ``ids`` decode to.

    ``ids`` and ``decoded`` are binary: little-endian unsigned 32-bit ids, and
    bytes. Each match of ``pattern`` is encoded separately, without special
    tokens. A null text counts as empty and has no ids; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    stamp = hash((frozenset(ranks.items()), pattern))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if stamp not in _encoders:
            _encoders[stamp] = TextEncoder(shared.value, pattern)
        own = _encoders[stamp]
        bytes_of = np.array([own.encoder.bytes_of.get(i, b"") for i in range(max(own.encoder.bytes_of) + 1)],
                            dtype=object)
        for part in slices(batches, "text"):
            ids = [own(x.as_py() or "") for x in part.column("text")]
            decoded = [b"".join(bytes_of[np.frombuffer(x, "<u4")]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                names=["key", "n_tokens", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(encode, f"key {kind}, n_tokens long, ids binary, decoded binary")
            .withColumnRenamed("key", key))
