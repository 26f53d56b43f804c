"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and, except for the last, returns
documents with the same columns. ``run`` writes every stage's result to the shared checkpoint
folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkpi.llm import decontaminate, jobs, language_id, line_dedup, packing, simhash
from shopkpi.session import work_dir
from shopkpi.tables import read_table

#: Documents whose likeliest language is less likely than this are taken for no language.
LEAST_CONFIDENCE = 0.4
#: What the steps read and change; other columns only come along.
NEEDED = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns as one, so that no step can replace one of them."""
    others = [c for c in docs.columns if c not in NEEDED]
    return docs.select(*NEEDED, F.struct(F.lit(None).cast("string").alias("_"), *others).alias("others"))


def with_others(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns in their first order."""
    return docs.select(*[c if c in NEEDED else F.col(f"others.`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language the model is confident of."""
    found = language_id.with_language(set_aside(docs), language_id.fit(docs.select("doc_id", "text", "lang")))
    kept = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= LEAST_CONFIDENCE)
    return with_others(found.where(kept), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many documents share; documents left without text go."""
    kept = line_dedup.with_kept_lines(set_aside(docs)).where("n_dropped = 0 OR trim(text) <> ''")
    return with_others(kept, docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near copies, once if its row is repeated.

    Documents without a ``doc_id`` stay, but for exact copies of each other.
    """
    groups = simhash.near_duplicates(docs, width=3, max_bits=3)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["first_id"], "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where(docs["doc_id"].isNull()).dropDuplicates(["text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = decontaminate.with_leaks(set_aside(docs), read_table(spark, tables_dir, "benchmark"))
    return with_others(marked.where(F.size("leaks") == 0), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(docs, vocabulary, jobs.TEXT_END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
