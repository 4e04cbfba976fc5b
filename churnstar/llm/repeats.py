"""Remove passages that an earlier document already holds.

Texts are parsed by recompression.  Runs of one word, then pairs of neighbours,
are replaced by new symbols, round after round.  A symbol's name follows from its
content alone, so names agree over the whole corpus, and so does the parse in
the interior of equal passages.  Each symbol comes with its surroundings: the
words that settled how it was parsed.  Wherever the same surroundings occur, the
same symbol does.

1. Documents send the names of their high-level symbols; a name that comes from
   two documents is shared.
2. Only windows around a shared symbol can repeat.  Documents send the names of
   these windows, and learn which ones start in an earlier document.
3. The words under such windows are cut.

Names and answers travel in packed arrays, one row per batch and receiving task.  Copies
within a batch are settled there and one of them is sent on, so a passage found
in a third of all documents costs a task one entry per batch, not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.operators.keys import dense_keys

WINDOW = 13
ROUNDS = 4
RUN_ENTRIES = 4_000_000
_FAR = 1 << 40
_PACKED = "bucket int, settled boolean, docs array<long>, names array<long>, starts array<int>"


def parse(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The surroundings of each symbol after ``rounds`` rounds, as word ranges [low, high).

    ``first[i]:first[i + 1]`` are the words of document i.  What would have to be
    known beyond a document's ends is marked by -1 or a very large bound.
    """
    symbol, doc = names, np.repeat(np.arange(len(first) - 1), np.diff(first))
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    for number in range(rounds):
        if not len(symbol):
            break
        if number == 0:
            starts_run = np.append(True, (symbol[1:] != symbol[:-1]) | (doc[1:] != doc[:-1]))
            head = np.flatnonzero(starts_run)
            size = np.diff(np.append(head, len(symbol)))
            symbol = np.where(size > 1, arrays.mix(symbol[head] + size.astype(np.uint64)), symbol[head])
            # That a run ends here shows in the word before and after it.
            doc, low, high = doc[head], low[head] - 1, high[head + size - 1] + 1
            opens = np.append(True, doc[1:] != doc[:-1])
            low[opens], high[np.append(opens[1:], True)] = -1, _FAR
        opens = np.append(True, doc[1:] != doc[:-1])
        closes = np.append(opens[1:], True)
        # A symbol of the left kind takes one of the right kind that follows it.
        right_kind = arrays.mix(symbol + np.uint64(number + 1)) & np.uint64(1) == 1
        taken = np.append(False, ~right_kind[:-1] & right_kind[1:]) & ~opens
        takes = np.append(taken[1:], False)
        before, after = np.roll(np.arange(len(symbol)), 1), np.roll(np.arange(len(symbol)), -1)
        low = np.where(right_kind & ~takes, np.where(opens, -1, np.minimum(low, low[before])), low)
        high = np.where(takes, high[after],
                        np.where(right_kind, high, np.where(closes, _FAR, np.maximum(high, high[after]))))
        symbol = np.where(takes, arrays.mix(symbol * np.uint64(3) + symbol[after]), symbol)
        symbol, doc, low, high = symbol[~taken], doc[~taken], low[~taken], high[~taken]
    return low, high


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in arrays.parts(texts):
        starts, ends, bounds = arrays.find_words(data, offsets, arrays.NOT_BLANK)
        yield first, arrays.name_words(data, starts, ends), bounds


def _symbols(words: np.ndarray, bounds: np.ndarray, window: int):
    """Names and surroundings of the symbols that a window can hold."""
    low, high = parse(words, bounds)
    fits = (low >= 0) & (high - low <= window)
    low, high = low[fits], high[fits]
    return arrays.name_spans(words, low, high), low, high


def _holds(low: np.ndarray, high: np.ndarray, starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Whether the window at each start holds one of the ranges whole."""
    nearest = np.full(n + 1, _FAR)
    np.minimum.at(nearest, low, high)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    return nearest[starts] <= starts + window


def _pack(names: np.ndarray, docs: np.ndarray, starts: np.ndarray | None, settled: bool,
          buckets: int) -> pa.RecordBatch:
    """One row per bucket of names, in document order."""
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    sizes = np.bincount(bucket, minlength=buckets)
    some = np.flatnonzero(sizes)
    sizes = sizes[some]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array(np.full(len(some), settled)), arrays.lists(docs[order], sizes),
         arrays.lists(names[order].view(np.int64), sizes),
         arrays.lists(np.zeros(0, np.int32), sizes * 0) if starts is None
         else arrays.lists(starts[order].astype(np.int32), sizes)],
        names=["bucket", "settled", "docs", "names", "starts"])


def _groups(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by (name, doc); per entry its group's smallest document, and largest."""
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    begins = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    sizes = np.diff(np.append(begins, len(names)))
    return order, np.repeat(docs[begins], sizes), np.repeat(docs[begins + sizes - 1], sizes)


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Batches without documents that have no key: nothing is earlier or later than those."""
    for batch in batches:
        if batch.column(0).null_count:
            batch = batch.filter(pc.is_valid(batch.column(0)))
        if batch.num_rows:
            yield batch.column(0).to_numpy(), batch


def _runs(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Join entries to runs of about ``RUN_ENTRIES``, whatever the size of the batches: the
    longer a run, the more of its repeats are settled before the shuffle."""
    held, size = [], 0
    for entries in found:
        held.append(entries)
        size += len(entries[0])
        if size >= RUN_ENTRIES:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _send_symbols(window: int, buckets: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for ids, batch in _present(batches):
            for first, words, bounds in _words(batch.column(1)):
                names, low, _ = _symbols(words, bounds, window)
                yield names, ids[first + np.searchsorted(bounds, low, "right") - 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, docs in _runs(find(batches)):
            order, least, most = _groups(names, docs)
            names, docs = names[order], docs[order]
            new = np.append(True, (names[1:] != names[:-1]) | (docs[1:] != docs[:-1]))
            sent = new & (docs == least)
            yield _pack(names[sent], docs[sent], None, False, buckets)
            known = new & (least != most)
            if known.any():
                yield _pack(names[known], docs[known], None, True, buckets)
    return run


def _send_windows(window: int, buckets: int, text: str) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for ids, batch in _present(batches):
            shared = np.unique(batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                               .view(np.uint64))
            for first, words, bounds in _words(batch.column(1).field(text)):
                names, low, high = _symbols(words, bounds, window)
                starts = arrays.ranges(bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0))
                known = np.isin(names, shared)
                n = len(words)
                # A window without any whole symbol, as in long runs, is sent as well.
                starts = starts[_holds(low[known], high[known], starts, window, n)
                                | ~_holds(low, high, starts, window, n)]
                doc = np.searchsorted(bounds, starts, "right") - 1
                yield arrays.name_spans(words, starts, starts + window), ids[first + doc], starts - bounds[doc]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, docs, starts in _runs(find(batches)):
            order, least, _ = _groups(names, docs)
            names, docs, starts = names[order], docs[order], starts[order]
            sent = docs == least
            yield _pack(names[sent], docs[sent], starts[sent], False, buckets)
            if not sent.all():
                yield _pack(names[~sent], docs[~sent], starts[~sent], True, buckets)
    return run


def _answer(batches: Iterator[pa.RecordBatch], windows: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per document, the shared names of its symbols, or the starts of its windows that an
    earlier document holds; packed by bucket of documents.  A task has all entries of
    its bucket of names."""
    docs, names, starts, done = [], [], [], []
    for batch in batches:
        flat = {k: batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in ("docs", "names", "starts")}
        settled = np.repeat(batch.column("settled").to_numpy(zero_copy_only=False),
                            batch.column("docs").value_lengths().to_numpy(zero_copy_only=False))
        value = flat["starts"] if windows else flat["names"]
        done.append((flat["docs"][settled], value[settled]))
        docs.append(flat["docs"][~settled])
        names.append(flat["names"][~settled])
        starts.append(value[~settled])
    if not docs:
        return
    docs, names, starts = np.concatenate(docs), np.concatenate(names), np.concatenate(starts)
    if len(docs):
        order, least, most = _groups(names, docs)
        hit = docs[order] > least if windows else least != most
        done.append((docs[order][hit], starts[order][hit]))
    docs, values = (np.concatenate(x) for x in zip(*done, strict=True))
    bucket = (arrays.mix(docs.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    sizes = np.bincount(bucket, minlength=buckets)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(buckets), pa.int32()), arrays.lists(docs[order], sizes),
         arrays.lists(values[order].astype(np.int64), sizes)], names=["bucket", "docs", "found"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its answers."""
    packed = [[b.column(k).flatten().to_numpy(zero_copy_only=False) for k in ("docs", "found")] for b in batches]
    if packed:
        docs, values = (np.concatenate(x) for x in zip(*packed, strict=True))
        order = np.argsort(docs, kind="stable")
        docs = docs[order].astype(np.int64)
        begins = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[begins]),
             arrays.lists(values[order].astype(np.int64), np.diff(np.append(begins, len(docs))))],
            names=["_doc", "_found"])


def _cut(window: int) -> Callable:
    def apply(pair: pa.Array) -> dict[str, pa.Array]:
        texts, found = pair.field(0), pair.field(1)
        flat = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        per_doc = pc.fill_null(pc.list_value_length(found), 0).to_numpy().astype(np.int64)
        at = np.concatenate([[0], np.cumsum(per_doc)])
        total, removed, kept = [], [], []
        for first, data, offsets in arrays.parts(texts):
            starts, ends, bounds = arrays.find_words(data, offsets, arrays.NOT_BLANK)
            n = len(offsets) - 1
            covered = np.zeros(len(starts) + 1, np.int64)
            begins = flat[at[first]:at[first + n]] + np.repeat(bounds[:-1], per_doc[first:first + n])
            np.add.at(covered, begins, 1)
            np.add.at(covered, begins + window, -1)
            keep = np.cumsum(covered)[:-1] == 0
            word = np.flatnonzero(keep)
            sizes = ends[word] - starts[word] + 1
            stop = np.cumsum(sizes)
            joined = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
            joined[arrays.ranges(stop - sizes, sizes - 1)] = data[arrays.ranges(starts[word], sizes - 1)]
            cuts = np.searchsorted(word, bounds)
            edges = np.concatenate([[0], stop])[cuts]
            flat_text = joined.tobytes()
            kept += [flat_text[a:max(a, b - 1)].decode()
                     for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            total.append(np.diff(bounds))
            removed.append(np.diff(bounds) - np.diff(cuts))
        return {"n_words": pa.array(np.concatenate(total)), "n_removed": pa.array(np.concatenate(removed)),
                "kept": pa.array(kept, pa.string())}
    return apply


def _numbered(held: DataFrame, text: Column) -> DataFrame:
    """``held`` with a key of its own for each text of a repeated key: keys and, within one, texts keep their order."""
    digest = F.md5(F.coalesce(text, F.lit("")))
    texts = held.where("_key IS NOT NULL").select(F.col("_key").alias("_old"), digest.alias("_digest")).distinct()
    numbers = dense_keys(texts, ["_old", "_digest"], "_number")
    return held.join(numbers, (F.col("_key") == F.col("_old")) & (digest == F.col("_digest")), "left").select(
        "_row", F.col("_number").alias("_key"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """``row`` (the document's columns), ``n_words``, ``n_removed`` and ``kept``.

    A word is removed if ``window`` consecutive words of its document that cover it
    also start in a document with a smaller integer ``key``.  ``kept`` joins the other words
    by one space.  Null, empty and short texts lose nothing; nor do documents
    whose key is null, or repeats inside one document.  Rows with one key and one text are one document; if a key
    has several texts, each is a document, in the order of their digests.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.col(key).cast("long").alias("_key"))
    own_text = F.col(f"_row.`{text}`")
    if not held.where("_key IS NOT NULL").groupBy("_key").count().where("count > 1").isEmpty():
        held = _numbered(held, own_text)

    def ask(rows: DataFrame, send: Callable, windows: bool) -> DataFrame:
        return (arrays.map_batches(rows, send, _PACKED).repartitionById(parts, "bucket")
                .mapInArrow(lambda batches: _answer(batches, windows, parts),
                            "bucket int, docs array<long>, found array<long>")
                .repartitionById(parts, "bucket").mapInArrow(_gather, "_doc long, _found array<long>"))

    # Both joins read the same shuffled documents, as both take whole rows from them.
    placed = held.repartition(parts, "_key")

    def answered(answers: DataFrame) -> DataFrame:
        return placed.join(answers.hint("shuffle_hash"), F.col("_key") == F.col("_doc"), "left")

    shared = ask(held.select("_key", own_text), _send_symbols(window, parts), False)
    repeated = ask(answered(shared).select("_key", "_row", "_found"), _send_windows(window, parts, text), True)
    cut = arrays.add_columns(answered(repeated).select("_row", "_found"), [("_row", text), ("_found",)],
                             "n_words long, n_removed long, kept string",
                             lambda: _cut(window))
    return cut.select(F.col("row._row").alias("row"), "n_words", "n_removed", "kept")
