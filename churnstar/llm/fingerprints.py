"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of each bit over the hashes of all word
shingles, so texts that differ in few shingles differ in few bits.  Pairs
within ``BITS`` bits are found by the pigeonhole principle: cut into more blocks
than bits may differ, two close fingerprints agree on a whole block.  The rest
is cut again in the same way, which makes the shared key longer and its groups
smaller without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.llm.components import connected_components
from churnstar.session import reliable_checkpoint

SHINGLE = 3
BITS = 3
SEED = 42
SMALL_GROUP = 16


def fingerprint_texts(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit integer; 0 without words."""
    prints = []
    digest = xxhash.xxh64_intdigest
    for _, data, offsets in arrays.parts(texts):
        data = arrays.LOWER[data]
        starts, ends, bounds = arrays.find_words(data, offsets, arrays.NOT_BLANK)
        # Words joined by one space, so that every shingle is one slice.
        lengths = ends - starts + 1
        stop = np.cumsum(lengths)
        joined = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
        joined[arrays.ranges(stop - lengths, lengths - 1)] = data[arrays.ranges(starts, lengths - 1)]
        n_words = np.diff(bounds)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        first = arrays.ranges(bounds[:-1], n_shingles)
        last = np.minimum(first + shingle, np.repeat(bounds[1:], n_shingles)) - 1
        flat = joined.tobytes()
        hashes = np.fromiter(
            (digest(flat[a:b], SEED) for a, b in zip((stop - lengths)[first].tolist(),
                                                     (stop - 1)[last].tolist(), strict=True)),
            np.uint64, len(first))
        counts = np.zeros((len(n_words), 64), np.int64)
        some = n_shingles > 0
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            begins = (np.cumsum(n_shingles) - n_shingles)[some]
            counts[some] = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        majority = counts * 2 > n_shingles[:, None]
        prints.append(np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel())
    return np.concatenate(prints)


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``row`` (the document's columns) and ``fingerprint`` as a long."""
    def compute():
        return lambda texts: {"fingerprint": pa.array(fingerprint_texts(texts, shingle))}
    return arrays.add_columns(docs, text, "fingerprint long", compute)


def _cut(value, low: int, width: int, pieces: int):
    """(position, width) of ``pieces`` nearly equal blocks of ``width`` bits."""
    edges = [low + width * i // pieces for i in range(pieces + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def block_keys(fingerprint: str, bits: int) -> list:
    """One struct (table, key) per choice of a block and of a block of the rest.

    The second cut runs over the fingerprint rotated so that the first block
    comes last; within ``bits`` bits both cuts have a block without a difference.
    """
    keys = []
    value = F.col(fingerprint)
    for i, (at, width) in enumerate(_cut(value, 0, 64, bits + 1)):
        rest = 64 - width
        turned = (F.shiftrightunsigned(value, at + width).bitwiseOR(F.shiftleft(value, rest - at))
                  if at + width < 64 else value)
        block = F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1))
        for j, (low, size) in enumerate(_cut(turned, 0, rest, bits + 1)):
            part = F.shiftrightunsigned(turned, low).bitwiseAND(F.lit((1 << size) - 1))
            keys.append(F.struct(F.lit(i * (bits + 1) + j).alias("table"),
                                 F.shiftleft(block, size).bitwiseOR(part).alias("key")))
    return keys


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= bits


def link_groups(group: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each group, all fingerprints that close pairs connect.

    ``group`` is sorted.  Small groups compare all pairs.  In a large group each
    fingerprint reached is compared with those not reached yet, so a cluster
    costs and yields one link per member.
    """
    begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(begins, len(group)))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        if not len(a):
            break
        a = a[_near(prints[a], prints[a + step], bits)]
        left.append(prints[a])
        right.append(prints[a + step])
    for begin, size in zip(begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        waiting, reached = prints[begin:begin + size], []
        while len(waiting):
            if reached:
                at = reached.pop()
            else:
                at, waiting = waiting[0], waiting[1:]
            near = _near(waiting, at, bits)
            if near.any():
                found = waiting[near]
                left.append(np.full(len(found), at))
                right.append(found)
                reached += list(found)
                waiting = waiting[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_fingerprints(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values as pairs within
    ``bits`` bits would; each is a close pair itself."""
    keyed = (prints.select("fingerprint", F.explode(F.array(*block_keys("fingerprint", bits))).alias("k"))
             .select(F.xxhash64("k.table", "k.key").alias("group"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if rows:
            group, value = (np.concatenate(x) for x in zip(*rows, strict=True))
            order = np.lexsort((value, group))
            a, b = link_groups(group[order], value[order], bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return keyed.repartition("group").mapInArrow(link, "a long, b long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """(key, fingerprint, component_id): documents linked by fingerprints that differ in
    ``bits`` bits or fewer, directly or through others, share the smallest key among them.

    Copies share a fingerprint and are compared once.  Texts without words, null
    included, have fingerprint 0 and are linked like any other.
    """
    marked = reliable_checkpoint(add_fingerprints(docs.select(F.col(key), F.col(text)), text, shingle)
                                 .select(F.col(f"row.`{key}`").alias("_key"), "fingerprint"))
    distinct = marked.groupBy("fingerprint").agg(F.min("_key").alias("smallest"))
    found = connected_components(link_fingerprints(distinct.select("fingerprint"), bits))
    joined = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    joined = reliable_checkpoint(joined)
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(F.col("_key").alias(key), "fingerprint",
                                                     "component_id")
