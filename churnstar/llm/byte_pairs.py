"""Byte-pair encoding of whole texts to token ids, and back.

Distinct words are encoded together.  Their symbols lie in one flat array; a
round looks up every adjacent pair by binary search over the sorted pair keys
of the merge table, and merges the pair of lowest rank in each word.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from churnstar.llm import arrays
from churnstar.llm.lexicon import Lexicon

#: The word pattern of byte-level vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    the byte's own Latin-1 character if printable, else the next one from U+0100."""
    letters, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte:
            letters[chr(byte)] = byte
        else:
            letters[chr(spare)] = byte
            spare += 1
    return letters


class BytePairs:
    """A vocabulary with its merges, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        vocab = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        pieces |= {i: t.encode() for t, i in self.specials.items()}
        size = max(pieces) + 1
        self.piece_lengths = np.array([len(pieces.get(i, b"")) for i in range(size)], np.int64)
        self.piece_first = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, flat, and the count for each word."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done = []
        while len(symbols):
            pairs = np.append(symbols[:-1] << 32 | symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            last = np.append(word[1:] != word[:-1], True)
            rank = np.where((self.keys[at] == pairs) & ~last, self.ranks[at], _NO_RANK)
            begins = np.flatnonzero(np.append(True, last[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
            finished = best == _NO_RANK
            done.append((word[finished], symbols[finished]))
            hit = (rank == best) & ~finished
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            place = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run) % 2 == 0
            symbols[hit] = self.merged[at[hit]]
            keep = ~finished & ~np.append(False, hit[:-1])
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), lengths
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def lexicon(self) -> Lexicon:
        """A memo of words as ``splitter`` gives them: a special token is its id."""
        def compute(words: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = self.encode_words([w if isinstance(w, str) else "" for w in words])
            special = [i for i, w in enumerate(words) if not isinstance(w, str)]
            ids = np.insert(ids, np.cumsum(counts)[special], [words[i] for i in special])
            counts[special] = 1
            return ids, counts
        return Lexicon(compute)

    def splitter(self):
        """A function from a text to its words; special tokens come as their ids."""
        words = regex.compile(PATTERN)
        if not self.specials:
            return words.findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        marks = tuple(self.specials)

        def split(text: str) -> list[str | int]:
            if not any(m in text for m in marks):
                return words.findall(text)
            found = []
            for i, piece in enumerate(special.split(text)):
                found += [self.specials[piece]] if i % 2 else words.findall(piece)
            return found
        return split

    def encode(self, texts: pa.Array, split, lexicon: Lexicon) -> pa.Array:
        """Token ids of each text; a null is an empty text."""
        ids, counts = [], []
        for first, _, offsets in arrays.parts(texts):
            docs = [split(t or "") for t in texts.slice(first, len(offsets) - 1).to_pylist()]
            number = lexicon.numbers(w for d in docs for w in d)
            sizes = lexicon.counts[number]
            ids.append(lexicon.values[arrays.ranges(lexicon.first[number], sizes)].astype(np.int32))
            ends = np.cumsum([len(d) for d in docs])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends], prepend=0))
        return arrays.lists(np.concatenate(ids), np.concatenate(counts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each id list; bytes that are no UTF-8 become U+FFFD."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        texts, first, begin = [], 0, 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, begin + arrays.PART_BYTES // 4)))
            part = flat[begin:ends[last - 1]].astype(np.int64)
            sizes = self.piece_lengths[part]
            data = self.piece_bytes[arrays.ranges(self.piece_first[part], sizes)].tobytes()
            cuts = np.concatenate([[0], np.cumsum(sizes)])[ends[first:last] - begin].tolist()
            texts += [data[a:b].decode(errors="replace") for a, b in zip([0, *cuts], cuts)]
            first, begin = last, int(ends[last - 1])
        return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``row`` (the document's columns) and ``token_ids`` by the vocabulary at ``path``;
    with ``decoded`` also the text that these ids decode to, from the same task.

    Equal to the tokenizer's own encoding without added special tokens,
    truncation or padding.  A special token written out in a text gets its id.  A
    null or empty text has no tokens.  The vocabulary, of fixed size, is read
    once and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairs(path))

    def compute():
        pairs = shared.value
        split, lexicon = pairs.splitter(), pairs.lexicon()

        def apply(texts: pa.Array) -> dict[str, pa.Array]:
            ids = pairs.encode(texts, split, lexicon)
            return {"token_ids": ids, "decoded": pairs.decode(ids)} if decoded else {"token_ids": ids}
        return apply

    return arrays.add_columns(docs, text, "token_ids array<int>" + ", decoded string" * decoded, compute)


def decode_tokens(encoded: DataFrame, path: str, ids: str = "token_ids") -> DataFrame:
    """``row`` (the given columns) and ``decoded``, the text of each id list; an
    empty or null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(BytePairs(path))

    def compute():
        return lambda lists: {"decoded": shared.value.decode(lists)}

    return arrays.add_columns(encoded, ids, "decoded string", compute)
