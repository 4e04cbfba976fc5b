"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match splitting backtracks when a match ends early.  Here the
vocabulary is a trie whose nodes know where to go on when no edge fits, and how
many pieces are complete by then.  A word is read once, left to right, and only
counted: no piece is built.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from churnstar.llm import arrays
from churnstar.llm.byte_pairs import BytePairs
from churnstar.llm.lexicon import Lexicon

#: A word is a run of characters other than white space and ASCII punctuation; each
#: punctuation character is a word of its own.
WORDS = r"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]"


class PieceCounter:
    """Trie over word-initial and continuing pieces, both as bytes."""

    def __init__(self, initial: set[bytes], continuing: set[bytes]):
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node
        whole = [False, False]           # node 0 starts a word, node 1 continues one
        parent = [(-1, 0), (-1, 0)]
        for root, pieces in ((0, initial), (1, continuing)):
            for piece in pieces:
                node = root
                for byte in piece:
                    key = node * 256 + byte
                    if key not in self.edges:
                        self.edges[key] = len(whole)
                        whole.append(False)
                        parent.append((node, byte))
                    node = self.edges[key]
                if node > 1:
                    whole[node] = True
        self.fail = [-1] * len(whole)    # where matching goes on; -1: nowhere
        self.popped = [0] * len(whole)   # pieces complete on the way there
        children: dict[int, list[int]] = {}
        for node, (above, _) in enumerate(parent):
            children.setdefault(above, []).append(node)
        queue = deque([0, 1])
        while queue:
            above = queue.popleft()
            for node in children.get(above, ()):
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                byte, at, count = parent[node][1], self.fail[above], self.popped[above]
                while at >= 0 and at * 256 + byte not in self.edges:
                    count += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.edges[at * 256 + byte], count

    @classmethod
    def from_byte_pairs(cls, path: str) -> "PieceCounter":
        """Pieces from a byte-level vocabulary: those with a leading space start words,
        the others continue them."""
        pairs = BytePairs(path)
        data, ends = pairs.piece_bytes.tobytes(), (pairs.piece_first + pairs.piece_lengths).tolist()
        special = set(pairs.specials.values())
        pieces = {data[a:b] for i, (a, b) in enumerate(zip(pairs.piece_first.tolist(), ends, strict=True))
                  if i not in special and b > a}
        initial = {p[1:] for p in pieces if p[:1] == b" " and len(p) > 1}
        return cls(initial, {p for p in pieces if p[:1] != b" "})

    def count(self, word: str) -> int:
        """Pieces of one word; 1, the unknown token, if the vocabulary cannot spell it."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word.encode():
            while (below := edges.get(node * 256 + byte, -1)) < 0:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = below
        while node > 1:
            total += popped[node]
            node = fail[node]
        return 1 if node < 0 else total

    def count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([self.count(w) for w in words], np.int64), np.ones(len(words), np.int64)


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``row`` (the document's columns), ``n_words`` and ``n_tokens`` of each whole text.

    A null or empty text, or one of white space only, has 0 of both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter.from_byte_pairs(path))

    def compute():
        lexicon, find = Lexicon(shared.value.count_words), regex.compile(WORDS).findall

        def apply(texts: pa.Array) -> dict[str, pa.Array]:
            words, tokens = [], []
            for first, _, offsets in arrays.parts(texts):
                found = [find(t or "") for t in texts.slice(first, len(offsets) - 1).to_pylist()]
                number = lexicon.numbers(w for d in found for w in d)
                sizes = np.array([len(d) for d in found], np.int64)
                sums = np.concatenate([[0], np.cumsum(lexicon.values[number])])
                words.append(sizes)
                tokens.append(np.diff(sums[np.cumsum(sizes)], prepend=0))
            return {"n_words": pa.array(np.concatenate(words)), "n_tokens": pa.array(np.concatenate(tokens))}
        return apply

    return arrays.add_columns(docs, text, "n_words long, n_tokens long", compute)
