"""Turn a table of raw documents into token ids for training.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder) and returns
the documents that it keeps, with the columns of the input; the last one returns
token ids.  ``run`` writes each stage's result to the shared checkpoint folder, so
that a stage is never computed twice and a lost executor costs one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnstar.llm import byte_pairs, contamination, fingerprints, language, surrogates
from churnstar.llm.queries import surrogate_key, tokenizer_path
from churnstar.session import scratch_folder
from churnstar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts like none of the languages; fill in missing labels."""
    judged = language.identify_languages(docs, language.fit_languages(docs)).where("accepted")
    return judged.select(*[F.col("row").getField(c).alias(c) if c != "lang" else F.coalesce("row.lang", "lang_pred").alias("lang")
                           for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows with the same id one stays, the least by all columns.  Documents without an id are
    told apart by their texts, and come after all others.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    # Whole rows travel in one column, so that none of theirs can clash with the id.
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce("doc_id", by_text).alias("_id"), "text")
    repeated = named.groupBy("_id").count().where("count > 1").select("_id")
    if not repeated.isEmpty():
        one = named.join(repeated, "_id", "left_semi").groupBy("_id").agg(F.min("row").alias("row"))
        named = named.join(repeated, "_id", "left_anti").select("row", "_id", "text").union(
            one.select("row", "_id", "row.text"))
    later = fingerprints.group_near_duplicates(named, "_id").where("_id != component_id").select("_id")
    return named.join(later, "_id", "left_anti").select("row.*")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that hold nothing else."""
    found = contamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    cut = contamination.cut_passages(found.where("n_hit = 0 OR n_hit < n_words"))
    return _with_text(cut, docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return _with_text(surrogates.replace_personal_data(docs, surrogate_key()), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    encoded = byte_pairs.encode_texts(docs, tokenizer_path(), decoded=True)
    return encoded.select("row.doc_id", "row.lang", "row.source", "token_ids",
                          F.size("token_ids").alias("n_tokens"), F.col("decoded").alias("text"))


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns, with the text in ``clean`` and its length."""
    new = {"text": F.col("clean").alias("text"), "n_chars": F.char_length("clean").cast("long").alias("n_chars")}
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
