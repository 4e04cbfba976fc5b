"""Find and cut benchmark passages out of training documents.

The training texts are indexed, not the benchmark.  Every Arrow batch of
documents is one shard with an FM-index over its words: the Burrows-Wheeler
transform of the word sequence in a wavelet matrix, plus sampled suffix
positions.  All test phrases are searched backwards at the same time, one word
per step.  Phrases that occur are located, and their word spans merged.

A shard's index leaves out words that no test phrase contains, and stretches
too short to hold the shortest phrase.  No occurrence can touch those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.session import reliable_checkpoint

WORD_BYTES = arrays.byte_set([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
WINDOW = 10
SAMPLE_STEP = 8
SHARD_WORDS = 1 << 20
BLOCK_BYTES = 32 << 20


class WaveletMatrix:
    """Rank and access over a sequence of small integers, one bit vector a level."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.words, self.counts, self.zeros = [], [], []
        for level in range(self.levels):
            bits = (values >> (self.levels - 1 - level)) & 1 == 1
            packed = np.packbits(bits, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            self.words.append(packed)
            counts = np.zeros(len(packed) + 1, np.int64)
            np.cumsum(np.bitwise_count(packed), out=counts[1:])
            self.counts.append(counts)
            self.zeros.append(len(values) - int(bits.sum()))
            values = np.concatenate([values[~bits], values[bits]])
        every = np.arange(symbols)
        self.base = self._descend(np.zeros(symbols, np.int64), every)

    def _ones(self, level: int, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[level][i >> 6] + np.bitwise_count(self.words[level][i >> 6] & below)

    def _descend(self, i: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            ones = self._ones(level, i)
            up = (symbol >> (self.levels - 1 - level)) & 1 == 1
            i = np.where(up, self.zeros[level] + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before position ``i``."""
        return self._descend(i, symbol) - self.base[symbol]

    def access(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(i), np.int64)
        for level in range(self.levels):
            ones = self._ones(level, i)
            up = (self.words[level][i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1
            symbol = symbol * 2 + up
            i = np.where(up, self.zeros[level] + ones, i - ones)
        return symbol


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of a sequence in which each 0 ends a stretch.

    Ranks by the first k symbols are refined to 2k.  Each 0 counts as a symbol
    of its own, so comparisons end there.  Only suffixes still tied are sorted.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    ends = int(np.count_nonzero(text == 0))
    rank = np.empty(n + 1, np.int64)
    new = np.concatenate([[True], np.diff(text[order]) != 0])
    new[:ends] = True
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    tied = np.flatnonzero(np.bincount(rank[:n], minlength=n)[rank[:n]] > 1)
    k = 1
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + k, n)] + 1
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        at = np.arange(len(tied))
        group = rank[tied]
        group_start = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, at, 0))
        key_start = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, at, 0))
        rank[tied] = group + key_start - group_start
        alone = np.bincount(key_start, minlength=len(tied))[key_start] == 1
        tied = tied[~alone]
        k *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    return suffixes


class ShardIndex:
    """FM-index of one shard's word ids; 0 stands between stretches and at the end."""

    def __init__(self, text: np.ndarray, symbols: int):
        suffixes = sort_suffixes(text)
        before = text[suffixes - 1]  # the last symbol, a 0, precedes the first
        self.ranks = WaveletMatrix(before, symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # A walk back from any position meets a sample before it leaves its stretch.
        sampled = (suffixes % SAMPLE_STEP == 0) | (before == 0)
        self.sample_of = np.where(sampled, np.cumsum(sampled) - 1, -1)
        self.samples = suffixes[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase (a row of word ids, right-aligned)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(lengths[live] >= back) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = phrases[live, -back]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows, by walking back to samples."""
        found = np.zeros(len(rows), np.int64)
        live, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(live):
            sample = self.sample_of[rows[live]]
            hit = sample >= 0
            found[live[hit]] = self.samples[sample[hit]] + steps
            live = live[~hit]
            symbol = self.ranks.access(rows[live])
            rows[live] = self.first[symbol] + self.ranks.rank(symbol, rows[live])
            steps += 1
        return found


@dataclass
class Phrases:
    """The distinct windows of a block of benchmark items."""

    names: np.ndarray      # sorted word names; word id = index + 1
    words: np.ndarray      # one right-aligned row of word ids per phrase
    lengths: np.ndarray
    item_first: np.ndarray  # items of phrase i: items[item_first[i]:item_first[i + 1]]
    items: np.ndarray

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str | None], window: int) -> "Phrases":
        rows: dict[tuple, set] = {}
        names = [np.zeros(0, np.uint64)]
        for first, data, offsets in arrays.parts(pa.array(texts, pa.string())):
            data = arrays.LOWER[data]
            starts, ends, bounds = arrays.find_words(data, offsets, WORD_BYTES)
            found = arrays.name_words(data, starts, ends)
            names.append(found)
            for i in range(len(offsets) - 1):
                words = tuple(found[bounds[i]:bounds[i + 1]].tolist())
                for at in range(max(1, len(words) - window + 1) if words else 0):
                    rows.setdefault(words[at:at + window], set()).add(item_ids[first + i])
        names = np.unique(np.concatenate(names))
        table = np.zeros((len(rows), window), np.int64)
        lengths = np.array([len(r) for r in rows], np.int64)
        for i, words in enumerate(rows):
            table[i, window - len(words):] = np.searchsorted(names, np.array(words, np.uint64)) + 1
        counts = np.array([len(v) for v in rows.values()], np.int64)
        return cls(names, table, lengths, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64),
                   np.array([x for v in rows.values() for x in sorted(v)], object))


def _stretches(kept: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of true flags of ``least`` words or more that
    stay inside one document."""
    padded = np.concatenate([[False], kept, [False]])
    begins, stops = padded[1:-1] & ~padded[:-2], padded[1:-1] & ~padded[2:]
    cuts = first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(kept))]
    begins[cuts] = kept[cuts]
    stops[cuts - 1] = kept[cuts - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    long = stops - begins >= least
    return begins[long], (stops - begins)[long]


def _search_shard(stretches: list[tuple[np.ndarray, np.ndarray]], phrases: Phrases):
    """Occurrences in a shard as (word position, length, phrase)."""
    text = np.concatenate([np.append(ids, 0) for ids, _ in stretches])
    where = np.concatenate([np.append(at, -1) for _, at in stretches])
    index = ShardIndex(text, len(phrases.names) + 1)
    low, high = index.search(phrases.words, phrases.lengths)
    hits = np.flatnonzero(high > low)
    counts = (high - low)[hits]
    phrase = np.repeat(hits, counts)
    return where[index.locate(arrays.ranges(low[hits], counts))], phrases.lengths[phrase], phrase


def search_batch(texts: pa.Array, phrases: Phrases) -> dict[str, pa.Array]:
    """Per text: its word count, and hit words, hit spans in bytes and item ids."""
    n = len(texts)
    n_words = np.zeros(n, np.int64)
    first_word = np.zeros(n + 1, np.int64)
    starts_all, ends_all, shard, shards, size = [], [], [], [], 0
    base = 0
    least = int(phrases.lengths.min()) if len(phrases.lengths) else 0
    for first, data, offsets in arrays.parts(texts):
        data = arrays.LOWER[data]
        starts, ends, bounds = arrays.find_words(data, offsets, WORD_BYTES)
        docs = len(offsets) - 1
        n_words[first:first + docs] = np.diff(bounds)
        first_word[first:first + docs + 1] = base + bounds
        if least and len(starts):
            names = arrays.name_words(data, starts, ends)
            ids = np.searchsorted(phrases.names, names)
            ids[ids == len(phrases.names)] = 0
            known = phrases.names[ids] == names
            begins, lengths = _stretches(known, bounds, least)
            # Byte positions are kept for indexed words only.
            at = arrays.ranges(begins, lengths)
            doc = np.searchsorted(bounds, at, "right") - 1
            starts_all.append((base + at, starts[at] - offsets[doc], ends[at] - offsets[doc]))
            if len(at):
                # A 0 closes each stretch.
                closed = np.cumsum(lengths)
                shard.append((np.insert(ids[at] + 1, closed[:-1], 0),
                              np.insert(base + at, closed[:-1], -1)))
                size += len(at)
                if size >= SHARD_WORDS:
                    shards.append(_search_shard(shard, phrases))
                    shard, size = [], 0
        base += len(starts)
    if shard:
        shards.append(_search_shard(shard, phrases))
    nothing = {"n_words": pa.array(n_words), "n_hit": pa.array(np.zeros(n, np.int64)),
               "spans": arrays.lists(np.zeros(0, np.int32), np.zeros(n, np.int64)),
               "items": arrays.lists(pa.array([], pa.string()), np.zeros(n, np.int64))}
    if not any(len(at) for at, _, _ in shards):
        return nothing
    at = np.concatenate([s[0] for s in shards])
    length = np.concatenate([s[1] for s in shards])
    phrase = np.concatenate([s[2] for s in shards])
    covered = np.zeros(base + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + length, -1)
    hit = np.cumsum(covered)[:-1] > 0
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[first_word])
    known, byte_from, byte_to = (np.concatenate(x) for x in zip(*starts_all, strict=True))
    begins, lengths = _stretches(hit, first_word, 1)
    left, right = np.searchsorted(known, begins), np.searchsorted(known, begins + lengths - 1)
    spans = np.stack([byte_from[left], byte_to[right]], 1).astype(np.int32).ravel()
    per_doc = np.diff(np.searchsorted(begins, first_word)) * 2
    doc = np.searchsorted(first_word, at, "right") - 1
    pairs = np.unique(doc * len(phrases.lengths) + phrase)
    doc, phrase = np.divmod(pairs, len(phrases.lengths))
    items: dict[int, set] = {}
    for d, p in zip(doc.tolist(), phrase.tolist(), strict=True):
        items.setdefault(d, set()).update(
            phrases.items[phrases.item_first[p]:phrases.item_first[p + 1]])
    return {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit),
            "spans": arrays.lists(spans, per_doc),
            "items": pa.array([sorted(items.get(i, ())) for i in range(n)], pa.list_(pa.string()))}


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document with the benchmark items whose phrases it contains.

    A phrase is ``window`` consecutive words of an item, or all words of a
    shorter item.  Words are runs of digits, letters and non-ASCII characters,
    compared without regard to ASCII case.

    Returns ``row`` (the document's own columns), ``n_words``, ``n_hit``,
    ``spans`` (start, end, start, end, ... in UTF-8 bytes of the text) and
    ``items`` (sorted item ids as strings).  A null or empty text has no words
    and no hits; items without words are ignored; a null item id is the string
    ``null``; an empty benchmark hits nothing.

    The benchmark is the query set.  It goes to the tasks in blocks of about
    ``block_bytes``; with several blocks the documents are passed over once per
    block and the hits are merged.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"),
                             F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(
            Phrases.of([r["item"] for r in mine], [r["text"] for r in mine], window))

        def compute(shared=shared, nested=found is not None):
            return lambda texts: search_batch(texts.field(text) if nested else texts, shared.value)

        schema = "n_words long, n_hit long, spans array<int>, items array<string>"
        if found is None:
            found = arrays.add_columns(docs, text, schema, compute)
        else:
            found = _merged(arrays.add_columns(reliable_checkpoint(found), "row", schema,
                                               compute), text)
    return found


def _merged(twice: DataFrame, text: str) -> DataFrame:
    """Join the hits of one more block to those found before."""
    def merge():
        def apply(pair: pa.Array) -> dict[str, pa.Array]:
            texts, old, new = (pair.field(i) for i in range(3))
            spans, hits = [], []
            for text, a, b in zip(texts.to_pylist(), old.to_pylist(), new.to_pylist(), strict=True):
                joined = merge_spans(a + b)
                words = 0
                if joined:
                    data = arrays.LOWER[np.frombuffer(text.encode(), np.uint8)]
                    starts = arrays.find_words(data, np.array([0, len(data)]), WORD_BYTES)[0]
                    edges = np.searchsorted(starts, joined)
                    words = int((edges[1::2] - edges[::2]).sum())
                spans.append(joined)
                hits.append(words)
            return {"spans": pa.array(spans, pa.list_(pa.int32())), "n_hit": pa.array(hits, pa.int64())}
        return apply

    flat = arrays.add_columns(twice, [("row", "row", text), ("row", "spans"), ("spans",)],
                              "spans array<int>, n_hit long", merge)
    old = F.col("row.row.items")
    return flat.select(F.col("row.row.row").alias("row"), F.col("row.n_words").alias("n_words"),
                       "n_hit", "spans",
                       F.array_sort(F.array_union(old, F.col("row.items"))).alias("items"))


def merge_spans(spans: list[int]) -> list[int]:
    """Union of [start, end) pairs given flat, in order and without overlaps."""
    merged: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def cut_passages(found: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``find_passages`` with ``clean``: the text without its hit spans.
    Untouched texts stay as they are, null included."""
    def compute():
        def apply(pairs: pa.Array) -> dict[str, pa.Array]:
            out = []
            for value, spans in zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist(), strict=True):
                if spans:
                    data, at, kept = value.encode(), 0, []
                    for start, end in zip(spans[::2], spans[1::2], strict=True):
                        kept.append(data[at:start])
                        at = end
                    value = b"".join([*kept, data[at:]]).decode()
                out.append(value)
            return {"clean": pa.array(out, pa.string())}
        return apply

    cut = arrays.add_columns(found, [("row", text), ("spans",)], "clean string",
                             compute)
    return cut.select("row.*", "clean")
