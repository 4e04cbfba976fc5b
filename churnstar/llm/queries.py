"""The corpus operations over the tables of a folder, one function each.

Long texts and token lists come back as SHA-256 digests next to their counts,
so that results can be compared and stored cheaply.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar.llm import (arrays, byte_pairs, contamination, fingerprints, language, packing, pages, pieces,
                           repeats, surrogates, urls, vectors)
from churnstar.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def surrogate_key() -> bytes:
    """The secret behind surrogates, from SURROGATE_KEY.  Without it they are reproducible by anyone."""
    return os.environ.get("SURROGATE_KEY", "churnstar").encode()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labelled documents of three of four folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    models = language.fit_languages(docs.where(fold != 2))
    judged = language.identify_languages(docs.select("doc_id", "text", (fold == 2).alias("held_out")), models)
    return judged.select("row.doc_id", "row.held_out", "lang_pred", "score", "accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that 13-word passages of earlier documents cover, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's direct links and the smallest vector it is linked to."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = pages.extract_text(read_table(spark, folder, "pages"))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked to."""
    docs = read_table(spark, folder, "documents")
    return fingerprints.group_near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.count_tokens(docs, tokenizer_path()).select("row.doc_id", "n_words", "n_tokens")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words inside benchmark passages, and the items these belong to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair token ids of each document, and the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs, tokenizer_path(), decoded=True)
    return encoded.select(
        "row.doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of each page's address under ``URL_RULES``."""
    rules = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES]))
        .alias("r")).select("r.*")
    judged = urls.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with surrogates for personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key()).select(
        "row.doc_id", F.col("clean").alias("text"), "n_replaced")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer_path(), ["doc_id"])

    def checksums(ids: pa.Array) -> dict[str, pa.Array]:
        data, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
        return {"ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())}

    summed = arrays.add_columns(pieces, "ids", "ids_crc32 long", lambda: checksums).select(
        "row.row.doc_id", "row.piece", "row.start", F.col("row.length").cast("long").alias("length"), "ids_crc32")
    return packing.pack(summed, ["doc_id", "piece"]).select("row.*", "sequence_id", "offset")
