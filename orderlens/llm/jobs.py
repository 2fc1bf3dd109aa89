"""Corpus jobs over a folder of tables: each reads ``documents`` whole and
returns one row per document (or piece, or passage) with stable digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import fingerprints, language_mix, line_cleaning, metric_join, near_duplicates, packing, passages, pieces, quality_ranking, resampling, token_alignment, token_counts, token_files
from orderlens.llm.text_io import read_documents
from orderlens.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def clean_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first cleaning verdict and text statistics of every document."""
    return line_cleaning.clean_lines(read_documents(spark, tables_dir)).drop("cleaned_text")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = read_documents(spark, tables_dir)
    model = language_mix.fit_languages(docs.where(~held_out()))
    found = language_mix.detect_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def rank_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels not held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~held_out())
    scored = quality_ranking.score_quality(docs, quality_ranking.fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces placed in sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def write_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written as ORC and read back as digests."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_digests(token_files.read_token_files(spark, path))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under a byte-level vocabulary."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir), percent=85)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(read_documents(spark, tables_dir))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, held against an edited copy and the next one."""
    return fingerprints.fingerprints(read_documents(spark, tables_dir))


def round_trip_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces and back: number and hash of its ids,
    and the digest of the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(read_documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.xxhash64("ids").alias("ids_hash"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn to resemble the benchmark texts."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resampling.resample(read_documents(spark, tables_dir), target)


def compare_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    return token_alignment.alignment_profile(
        read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document among those with shingle sets that are 0.8 alike."""
    return metric_join.similar_documents(read_documents(spark, tables_dir))
