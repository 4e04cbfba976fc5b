"""Byte-pair ids against the tokenizers library, and piece counts against a greedy search."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from churnstar.llm import byte_pairs, pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n \t x  y", "don't we'll I'M", "a<|endoftext|> b <|endoftext|>", "\0<|endoftext|>",
       "aaaaaaaaaaaa aaa", "\x1c\x1d x\x85y\xa0 z", "日本語テキスト 🙂🙂👩‍👩‍👧", "x" * 5000, "é" * 999 + " ١٢٣ ½ Ⅷ",
       "ÀÉ naïve   ", "​﻿", "tab\tnew\r\nline  "]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "abcdefghij etaoin  \n\t'.,!?0123456789éüñß中文한🙂\x00\x1f\x85\xa0　"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 200))) for _ in range(300)]


def test_ids_and_round_trip(spark, texts):
    reference = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS token_ids")
    out = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, PATH), PATH).collect()
    assert len(out) == len(texts)
    both = {r["row"]["doc_id"]: (r["token_ids"], r["decoded"])
            for r in byte_pairs.encode_texts(docs, PATH, decoded=True).collect()}
    for r in out:
        text = texts[r["row"]["row"]["doc_id"]] or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        assert r["row"]["token_ids"] == ids, text
        assert both[r["row"]["row"]["doc_id"]] == (ids, text)
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False) == text


def greedy(word, initial, continuing):
    data, at, total = word.encode(), 0, 0
    while at < len(data):
        known = continuing if at else initial
        size = next((n for n in range(len(data) - at, 0, -1) if data[at:at + n] in known), 0)
        if not size:
            return 1
        at, total = at + size, total + 1
    return total


def test_piece_counts_match_greedy_search():
    rng = random.Random(1)
    for _ in range(60):
        vocab = ["".join(rng.choices("abc", k=rng.randint(1, 5))).encode() for _ in range(24)]
        initial, continuing = set(vocab[:12]), set(vocab[12:])
        counter = pieces.PieceCounter(initial, continuing)
        for _ in range(200):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, initial, continuing), (word, vocab)


def test_token_counts_of_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["row"]["doc_id"]: (r["n_words"], r["n_tokens"]) for r in pieces.count_tokens(docs, PATH).collect()}
    assert out[0] == out[1] == out[2] == (0, 0)
    counter = pieces.PieceCounter.from_byte_pairs(PATH)
    assert out[4] == (9, sum(map(counter.count, "don ' t we ' ll I ' M".split())))
    assert pieces.count_tokens(docs.limit(0), PATH).count() == 0
