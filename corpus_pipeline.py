"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet under the
shared checkpoint folder, so a stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import jobs, language_mix, line_cleaning, near_duplicates, packing, passages
from orderlens.llm.text_io import read_documents, written


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes failing lines, and documents that break the quality rules."""
    judged = line_cleaning.clean_lines(docs, keep_source=True).where("kept")
    renewed = {"text": F.col("cleaned_text").alias("text")}
    if "n_chars" in docs.columns:
        renewed["n_chars"] = F.char_length("cleaned_text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return judged.select(*[renewed.get(c, F.col(f"source.`{c}`")) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, and those that every mixture of the
    labelled languages explains far worse than it explains labelled documents.
    Without labels to learn from, all documents stay."""
    model = language_mix.fit_languages(docs.where(~jobs.held_out()))
    if not model.languages:
        return docs
    limits = language_mix.lowest_fits(docs.where(jobs.held_out()), model)
    found = language_mix.detect_languages(docs, model)
    unknown = F.col("lang_pred") == language_mix.UNDETERMINED
    for language, lowest in limits.items():
        unknown |= (F.col("lang_pred") == language) & (F.col("fit") < lowest)
    return docs.join(found.where(unknown).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds too."""
    return passages.without_passages(docs, written(passages.repeated_passages(docs), "passages"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packing."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
