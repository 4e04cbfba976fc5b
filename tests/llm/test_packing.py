"""Packed sequences against best fit done piece by piece, and against the documents' own token ids."""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

from churnstar.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, size):
    """The sizes of the sequences when each piece, longest first, goes to the tightest open one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=size)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return sorted(rooms)


def test_runs_equal_best_fit_one_by_one():
    rng = random.Random(3)
    for size in [1, 2, 7, 64, 100]:
        for _ in range(40):
            lengths = rng.choices(range(1, size + 1), weights=[1 / n for n in range(1, size + 1)], k=rng.randint(1, 300))
            runs = packing.best_fit(Counter(lengths), size).tolist()
            taken = {}
            for place, length in enumerate(sorted(lengths, reverse=True)):
                first, sequence, each, offset = [r for r in runs if r[0] <= place][-1]
                taken.setdefault(sequence + (place - first) // each, []).append(
                    (offset + (place - first) % each * length, length))
            left = []
            for spans in taken.values():
                spans.sort()
                assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
                left.append(size - sum(n for _, n in spans))
            assert sorted(left) == one_by_one(lengths, size)
    assert len(packing.best_fit({}, 8)) == 0


def test_sequences_hold_every_document_once(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "word " * 3000, "a<|endoftext|>b", " " * 3_000_000 + "x", "日本 🙂" * 700] + [
        " ".join(rng.choices(["one", "two", "naïve", "data", "\n"], k=rng.randint(1, 900))) for _ in range(120)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(8, texts[8], "x"), (9, "another text", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(4)
    cut = packing.cut_documents(docs, PATH, ["doc_id", "sequence_id"], size=512, end=0)
    out = packing.pack(cut.selectExpr("row.doc_id", "piece", "start", "length", "ids"), ["doc_id", "piece"], size=512)
    reference = Tokenizer.from_file(PATH)
    want = Counter((i, tuple(reference.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in rows)

    pieces = [r["row"].asDict() | {"at": (r["sequence_id"], r["offset"])} for r in out.collect()]
    sequences = {r["sequence_id"]: r["token_ids"] for r in packing.sequences(out).collect()}
    for p in pieces:
        sequence, offset = p["at"]
        assert sequences[sequence][offset:offset + p["length"]] == p["ids"] and len(p["ids"]) == p["length"]
    assert max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in want.elements())
    assert len(sequences) == len(one_by_one([p["length"] for p in pieces], 512))

    found = Counter()
    for i in {p["doc_id"] for p in pieces} - {8, 9}:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert [p["length"] for p in own[1:]] == [512] * (len(own) - 1)
        found[i, tuple(t for p in own for t in p["ids"])] += 1
    assert found == Counter({k: n for k, n in want.items() if k[0] not in (8, 9)})
    assert packing.pack(cut.selectExpr("row.doc_id", "piece", "length").limit(0), ["doc_id"]).count() == 0
