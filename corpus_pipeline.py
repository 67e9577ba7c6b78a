"""Corpus pipeline: language filtering, document and substring dedup, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Usage:
``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm import bpe
from siterank.llm.jaccard_join import drop_near_duplicates
from siterank.llm.language_id import fit_language_classifier, identify_language
from siterank.llm.mixing import mix_sources, repeat_documents
from siterank.llm.queries import read_table, rotating_weight, load_word_tokenizer
from siterank.llm.substring_dedup import remove_duplicate_substrings
from siterank.llm.tasks import spread
from siterank.runtime.session import build_session
from siterank.runtime.workspace import scratch_folder

# Set below 0.5 so that documents with long quotes in a second language still pass.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``.

    The classifier is trained on the input's ``lang`` column, so an unlabeled corpus yields no rows.
    """
    packed_df = spread(docs).select("text", F.struct("*").alias("row"))
    classified_df = identify_language(packed_df, fit_language_classifier(docs))
    return classified_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a lower id.

    Documents emptied by this are dropped, and ``n_chars`` is recomputed for modified documents.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", metadata))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match source weights that cycle through 1, 2, 3.

    Upsampled documents appear as duplicate rows. Documents with no words are dropped.
    """
    return repeat_documents(docs, mix_sources(docs, rotating_weight()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, treating null text as empty."""
    return bpe.encode(spread(docs), load_word_tokenizer()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
