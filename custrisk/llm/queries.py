"""Each operator applied to its whole table, with production parameters; results are digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.llm import bpe, jaccard_join, language_id, language_model, order_minhash, packing, quality, repeats, sharding, suffixes, tokens, warc
from custrisk.sources import storage


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.table_path(data_dir, table))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier one has."""
    return repeats.remove_repeats(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of word 5-grams have a Jaccard index of 0.8 or more."""
    return jaccard_join.near_duplicates(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, as byte-level BPE ids, into sequences of at most 2048 tokens."""
    pieces = tokens.token_pieces(_read(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), 2048)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, 2048)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them with each other and the next document."""
    return order_minhash.fingerprints(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("signature")).alias("fingerprint"), order_minhash.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learnt from four fifths of them; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    documents = _read(spark, data_dir, "documents")
    model = language_model.learn(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of those with a label; ``held_out`` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = _read(spark, data_dir, "documents")
    classifier = language_id.learn(documents.where(~held_out))
    return language_id.identify(documents, classifier).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep those that the weighed votes of the quality rules call good."""
    return quality.judge(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-level BPE vocabulary, decode it again, and return digests of both."""
    return bpe.round_trip(_read(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the strings of 100 bytes or more that already occur earlier."""
    return suffixes.remove_repeated_bytes(_read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the documents into 40 contiguous shards of nearly equal bytes."""
    return sharding.balanced_shards(_read(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into WARC archives, repeated payloads as revisits, and list what the archives hold."""
    archives = warc.write_archives(_read(spark, data_dir, "pages"), storage.scratch_path(spark, "warc"))
    return warc.read_archives(archives).where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
