"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A Python string per word would dominate the cost of every pass over a corpus.
These helpers find and name words on the UTF-8 bytes of a whole Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(separators: Sequence[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags: true for every byte outside the separator ranges."""
    table = np.ones(256, bool)
    for low, high in separators:
        table[low:high + 1] = False
    return table


NOT_BLANK = byte_set([(0x20, 0x20), (0x09, 0x0D)])


def parts(texts: pa.Array, limit: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string array into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets): row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``.  A null is an empty text.  A text
    longer than the limit is a part of its own, whole.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of word bytes inside each text: (starts, ends, first),
    where ``first[i]:first[i + 1]`` are the words of text i."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts_here[cuts] = inside[1:-1][cuts]
    ends_here[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        for name, base in (("_powers", _MULTIPLIER), ("_inverses", pow(_MULTIPLIER, -1, 2**64))):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            globals()[name] = np.multiply.accumulate(values)


def name_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each slice ``values[start:end]``: equal slices have equal
    names anywhere in the corpus, different ones differ but for chance of 2**-64."""
    _grow_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def name_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``name_spans`` of words given as byte ranges."""
    return name_spans(_BYTE_VALUES[data], starts, ends)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``start, start + 1, ..., start + count - 1``."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list array whose i-th list holds the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` for long texts: batches of about ``BATCH_BYTES`` bound what a task holds.

    Spark's default, meant for short rows, lets a batch grow sixteen times as large.  A
    session that sets a limit of its own keeps it; else the session has this one from now on.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in conf.getAll:
        conf.set(limit, BATCH_BYTES)
    return df.mapInArrow(run, schema)


def _at(rows: pa.StructArray, path: Sequence[str]) -> pa.Array:
    for name in path:
        rows = rows.field(name)
    return rows


def add_columns(df: DataFrame, value: str | Sequence[Sequence[str]], schema: str,
                compute: Callable[[], Callable[[pa.Array], dict[str, pa.Array]]]) -> DataFrame:
    """Rows ``(row, <schema>)``: each row of ``df`` as a struct, and new columns
    computed in Arrow batches, without a shuffle.

    Keeping the input row in one struct leaves its columns intact whatever they
    are called.  ``compute`` is called once per task and returns the function
    that turns a batch of values into the columns named in ``schema``.  ``value`` names
    the column that it takes; a list of paths into nested columns gives a struct of these.
    Values are taken from the row itself, so long texts reach the task once.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    new = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = compute()
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0)
                made = apply(rows.field(value) if isinstance(value, str) else pa.StructArray.from_arrays(
                    [_at(rows, path) for path in value], names=[str(i) for i in range(len(value))]))
                yield pa.RecordBatch.from_arrays([rows, *(made[f.name] for f in new)],
                                                 names=["row", *new.names])

    return map_batches(packed, run, T.StructType([*packed.schema.fields, *new.fields]))
