"""Corpus jobs of ``(spark, tables_dir)``: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkpi.llm import (
    chat_repair, decontaminate, fingerprints, language_id, line_dedup, packing, ppm, pseudonyms,
    repeated_text, sentence_pieces, simhash)
from shopkpi.tables import read_table

TEXT_END_ID = 2


def sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def share(doc_id: Column, parts: int) -> Column:
    """A fixed random part from 0 to ``parts - 1`` for each document, to hold some out."""
    return F.crc32(doc_id.cast("string")) % parts


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its turns in legal order, as one text for training."""
    return chat_repair.rendered_conversations(read_table(spark, tables_dir, "conversations"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of the text that stays."""
    kept = line_dedup.with_kept_lines(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its edit distance."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that occur more than once."""
    kept = repeated_text.without_repeats(read_table(spark, tables_dir, "documents"), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms.

    ``key`` is the secret that fixes the pseudonyms: ``$PSEUDONYM_KEY`` if not given.
    """
    key = key or os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to a secret of your own, or use trial_pseudonyms")
    return pseudonyms.pseudonymised(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def trial_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pseudonymised_documents`` with a key that anyone can read here: not for publishing."""
    return pseudonymised_documents(spark, tables_dir, "trial")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece.

    ``tokenizers`` is the folder of the vocabulary files, ``$TOKENIZER_DIR`` if not given.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(read_table(spark, tables_dir, "documents"), vocabulary, TEXT_END_ID)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited form and of the next document."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = F.coalesce(share(F.col("doc_id"), 5) != 1, F.lit(True))
    return ppm.scored(docs.withColumn("learn", learn)).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(share(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest ``doc_id`` among its near copies."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, max_bits=3)
    return groups.select("doc_id", simhash.as_hex(F.col("bits")).alias("fingerprint"), "component_id")


def piece_encodings(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many pieces each document has, and the digests of their ids and of the text they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.with_pieces(read_table(spark, tables_dir, "documents"), model)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), sha256("decoded").alias("decoded_sha256"))
