"""Byte-level BPE: texts to token ids by a file of merge ranks, and back.

A sequence of tokens is the merged form of its text exactly when each two neighbours are what
merging their joined bytes gives. So the encoder looks up the longest token at each place, takes
shorter ones where neighbours do not fit, and steps back from places that lead nowhere. No
place is left twice, which keeps the time linear in the text, however long a word is.
"""
from __future__ import annotations

import base64
import os
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Split pattern that goes with the vocabulary files: contractions, letters, digits, other signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MEMO_ENTRIES = 250_000
_MEMO_LETTERS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Encodes pieces of text by merge ranks; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()
        self.made_of: dict[int, list[int]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, text: bytes, fewest: int = 1) -> list[int]:
        """Merges the pair of lowest rank, the first of equals, until no pair is a token or ``fewest`` parts are left.
        Quadratic, so for short texts."""
        parts = [text[i:i + 1] for i in range(len(text))]
        none = len(self.ranks)
        while len(parts) > fewest:
            found = [self.ranks.get(a + b, none) for a, b in pairwise(parts)]
            rank = min(found)
            if rank == none:
                break
            at = found.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def halves(self, token: int) -> list[int]:
        """The two tokens that merge into this one last. A single byte has one part, and more than two mean that merging never makes it."""
        known = self.made_of.get(token)
        if known is None:
            known = self.made_of[token] = self.merge(self.tokens[token], fewest=2)
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two.

        Undoes their merges, the latest first. The parts that then face each other must not have had a merge of their own before
        the one undone.
        """
        known = self.fitting.get((left, right))
        if known is not None:
            return known
        if len(self.fitting) >= _MEMO_ENTRIES:
            self.fitting.clear()
        pair, before = (left, right), len(self.ranks)
        fits = len(self.halves(left)) <= 2 and len(self.halves(right)) <= 2
        while fits:
            fits = self.ranks.get(self.tokens[left] + self.tokens[right], before) >= before
            inner, outer = self.halves(left), self.halves(right)
            if len(inner) == 2 and (left > right or len(outer) == 1):
                before, left = left, inner[1]
            elif len(outer) == 2:
                before, right = right + 1, outer[0]  # of equal ranks the left one merges first
            else:
                break
        self.fitting[pair] = fits
        return fits

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece, the same as merging it."""
        longest = array("H", bytes(2 * len(piece)))
        for end, size in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = size  # ends rise, so the longest match at a place comes last
        path: list[int] = []
        closed = bytearray(len(piece) + 1)
        at, token = 0, self.ranks[piece[:longest[0]]]
        while True:
            while token is not None:
                end = at + self.sizes[token]
                if not closed[end] and (not path or self.fits(path[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:  # nothing fits here, on whatever way one comes
                closed[at] = 1
                token = path.pop()
                at -= self.sizes[token]
                token = self.shorter[token]
                continue
            path.append(token)
            at = end
            if at == len(piece):
                return path
            token = self.ranks[piece[at:at + longest[at]]]

    def packed(self, piece: str) -> bytes:
        """Ids of a piece as 32-bit integers; short pieces are remembered, the latest ones and those used again."""
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.encode(piece.encode("utf-8", "replace")), "<i4").tobytes()
        if len(piece) <= _MEMO_LETTERS:
            if len(self.pieces) >= _MEMO_ENTRIES:
                self.older = dict(self.pieces)
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids


class ByteBpe:
    """Column functions that encode texts and decode ids with one vocabulary.

    The ranks go to the executors once; their size is that of the vocabulary file.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = PATTERN) -> None:
        ranks = read_ranks(ranks_path)
        missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing:
            raise ValueError(f"{os.path.basename(ranks_path)} has no token for the bytes {missing}")
        # Each Python worker keeps its copy of a broadcast value, so what it builds from the ranks is put there too.
        self._shared = spark.sparkContext.broadcast({"ranks": ranks})
        self._pattern = pattern

    def encode(self, texts: Column | str) -> Column:
        """Token ids (``array<int>``) of each text; special tokens are plain text. None for an empty text, null for null."""
        shared, pattern = self._shared, self._pattern

        @F.arrow_udf("array<int>")
        def ids_of(rows: pa.Array) -> pa.Array:
            kept = shared.value
            encoder = kept.get("encoder") or kept.setdefault("encoder", PieceEncoder(kept["ranks"]))
            pieces, split = encoder.pieces, regex.compile(pattern).findall
            ids, ends = [], [0]
            for row in rows:
                text = row.as_py() or ""
                found = b"".join([pieces.get(piece) or encoder.packed(piece) for piece in split(text)])
                ids.append(found)
                ends.append(ends[-1] + len(found) // 4)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=rows.is_null())

        # Deterministic functions are inlined into all that use them, and would run again for each.
        return ids_of.asNondeterministic()(texts)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of each list of ids; null for null. An id outside the vocabulary is an error."""
        shared = self._shared

        @F.arrow_udf("binary")
        def bytes_of(rows: pa.Array) -> pa.Array:
            kept = shared.value
            tokens = kept.get("tokens") or kept.setdefault("tokens", {rank: token for token, rank in kept["ranks"].items()})
            return pa.array([None if part is None else b"".join(map(tokens.__getitem__, part.tolist())) for part in id_lists(rows)],
                            pa.binary())

        return bytes_of(ids)


def id_lists(rows: pa.ListArray) -> list[np.ndarray | None]:
    """The lists of an Arrow column as arrays, without a Python object for each id."""
    values = rows.values.to_numpy(zero_copy_only=False)
    ends = rows.offsets.to_numpy()
    return [values[start:end] if there else None for start, end, there in zip(ends, ends[1:], rows.is_valid().to_pylist())]
