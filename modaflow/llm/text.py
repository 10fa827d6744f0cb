"""Words, hashes and per-row Python functions shared by the corpus operators.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``. Python's
``bytes.split()`` and ``bytes.lower()`` treat exactly these characters as blank
and change only A-Z, so texts are handled as UTF-8 bytes.
"""
from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def lower_words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def numbered_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The different words of a UTF-8 text, and for each word of the text its number among them."""
    words = pc.ascii_split_whitespace(pa.array([text.strip()], pa.large_string())).flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * _MIXER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, in order; empty when there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    out = hashes[:count].copy()
    for shift in range(1, n):
        out *= _MULTIPLIER
        out += hashes[shift:shift + count]
    return mix(out)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)


def row_function(function: Callable, returns: str) -> Callable[..., Column]:
    """Column function that calls ``function`` on each row and yields its tuple as a struct."""
    names = StructType.fromDDL(returns).names

    @F.pandas_udf(returns)
    def apply(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(*row) for row in zip(*columns)], columns=names)

    return apply


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict], returns: str,
             slice_rows: int = 1024) -> DataFrame:
    """Calls ``function`` on slices of ``df`` and takes the columns it returns.

    The output may have any number of rows. Slices bound the Python objects alive at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                out = function(batch.slice(start, slice_rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type, from_pandas=False) for f in schema], schema=schema)

    return df.mapInArrow(run, returns)


def keep_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Sets columns that start with ``_``, as the helper columns of ``operator`` do, aside under another name while it runs."""
    @functools.wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        aside = {name: f"own {name}" for name in docs.columns if name.startswith("_")}
        if not aside:
            return operator(docs, *args, **options)
        return operator(docs.withColumnsRenamed(aside), *args, **options).withColumnsRenamed({new: name for name, new in aside.items()})

    return run


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Runs of equal ``key`` in batches sorted by it; only one run is held at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and keys[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)
