"""Pack documents into as few training sequences of a fixed size as best fit can.

Documents are encoded and closed by an end token; only one longer than a sequence is cut.  Pieces are placed
by best-fit decreasing: longest first, each into the open sequence with the least room that holds it.  A segment
tree over the room left finds that sequence in logarithmic time.

Pieces of one length are alike, so the packing follows from the number of pieces per length, a table of at most one
row per token of a sequence.  The driver packs these counts into runs of equal sequences.  Spark numbers the pieces
from longest to shortest, and each task looks up its pieces' places in the runs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnstar.llm import arrays
from churnstar.llm.byte_pairs import PATTERN, BytePairs, byte_letters
from churnstar.operators.keys import dense_keys
from churnstar.session import reliable_checkpoint

SEQUENCE_TOKENS = 2048


class Encoder:
    """Token ids of texts by a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = [vocab[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in spec["model"]["merges"]]
        if merged != sorted(set(merged)):
            raise ValueError(f"{path}: token ids do not follow the order of merges")
        ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in specials}
        self._fast = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)
        self._any = BytePairs(path)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of a million blanks exceeds the stack of the word pattern there
            pairs = self._any
            return pairs.encode(pa.array([text]), pairs.splitter(), pairs.lexicon()).flatten().to_numpy()


def cut_documents(docs: DataFrame, path: str, keep: Sequence[str], text: str = "text",
                  size: int = SEQUENCE_TOKENS, end: int = 0) -> DataFrame:
    """Token ids in pieces of at most ``size``: ``row`` (the columns ``keep`` of the document), ``piece`` from 0,
    ``start`` (the document's tokens before it), ``length`` and ``ids``.

    Each document ends with the token ``end``; a null or empty text has only that one.  A document of more than
    ``size`` tokens gives full pieces, apart from the first, which takes the remainder.  The vocabulary at ``path``
    is read on the driver and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(path))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").alias("text"))
    new = T.StructType.fromDDL("piece int, start long, length int, ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for first, _, offsets in arrays.parts(batch.column("text")):
                texts = batch.column("text").slice(first, len(offsets) - 1).to_pylist()
                ids = [np.append(encoder.ids(t or ""), end).astype(np.int32) for t in texts]
                tokens = np.array([len(i) for i in ids])
                pieces = -(-tokens // size)
                doc, piece = np.repeat(np.arange(len(ids)), pieces), arrays.ranges(np.zeros_like(pieces), pieces)
                head = tokens - (pieces - 1) * size
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * size)
                length = np.where(piece == 0, head[doc], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(first + doc)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length, pa.int32()), arrays.lists(np.concatenate(ids), length)], names=["row", *new.names])

    return arrays.map_batches(packed, run, T.StructType([packed.schema["row"], *new.fields]))


class Rooms:
    """Runs of open sequences by the room left in them, under a segment tree."""

    def __init__(self, size: int):
        self._half = 1 << size.bit_length()
        self._open = [0] * (2 * self._half)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self._half + room
        while node:
            self._open[node] += change
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on; those without room are full."""
        if room and count:
            self._runs[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self._runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length``."""
        node = self._half + length
        while not self._open[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._half:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._half


def best_fit(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Rows (piece, sequence, each, offset): from this piece on, in order of falling length, ``each`` pieces go side by
    side into every sequence from ``sequence`` on, the first at ``offset``.  Equal pieces fill the tightest sequence
    until it has no room for another, so whole runs are placed at once, with the result of placing them singly.
    """
    rooms, rows, piece, sequences = Rooms(size), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                new = -(-left // (size // length))
                rooms.put(size, sequences, new)
                sequences += new
                continue
            (first, count), each = rooms.take(room), room // length
            placed = min(left, count * each)
            full, rest = divmod(placed, each)
            rows.append((piece, first, each, size - room))
            rooms.put(room - each * length, first, full)
            if rest:
                rooms.put(room - rest * length, first + full, 1)
            used = full + (rest > 0)
            rooms.put(room, first + used, count - used)
            piece, left = piece + placed, left - placed
    return np.array(rows, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, order: Sequence[str], length: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``row`` (the columns of ``pieces``), ``sequence_id`` from 0 and ``offset``, the piece's place in its sequence.

    Pieces of one length are placed in ``order``, nulls first; rows that agree in it are placed in any order.
    Lengths lie between 1 and ``size``.  Pieces are sorted by range, which also splits a length that most pieces have.
    """
    packed = reliable_checkpoint(pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")))
    by_length = F.col("row").getField(length)
    counts = {r["length"]: r["count"] for r in packed.groupBy(by_length.alias("length")).count().collect()}
    if any(n is None or not 0 < n <= size for n in counts):
        raise ValueError(f"a piece's length must lie between 1 and {size}")
    shared = packed.sparkSession.sparkContext.broadcast(best_fit(counts, size))
    placed = dense_keys(packed, [by_length.desc(), *[F.col("row").getField(c) for c in order]], "place", start=0)

    def compute():
        runs = shared.value

        def apply(values: pa.Array) -> dict[str, pa.Array]:
            place, own = (values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            first, sequence, each, offset = runs[np.searchsorted(runs[:, 0], place, "right") - 1].T
            return {"sequence_id": pa.array(sequence + (place - first) // each),
                    "offset": pa.array(offset + (place - first) % each * own)}
        return apply

    found = arrays.add_columns(placed, [["place"], ["row", length]], "sequence_id long, offset long", compute)
    return found.select("row.row", "sequence_id", "offset")


def sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The training sequences of packed pieces: ``sequence_id`` and ``token_ids`` in order of their offsets."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(
        F.struct("offset", F.col("row").getField(ids).alias("ids")))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("token_ids"))
