"""Predefined queries, each applying one operator to a full table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm import bpe
from siterank.llm.jaccard_join import cluster_near_duplicates
from siterank.llm.language_id import fit_language_classifier, identify_language
from siterank.llm.license_scan import scan_licenses
from siterank.llm.license_templates import COMMON_NAMES
from siterank.llm.lm_scoring import fit_attention_model, score_texts
from siterank.llm.mixing import mix_sources
from siterank.llm.substring_dedup import remove_duplicate_substrings
from siterank.llm.tasks import spread
from siterank.llm.top_k_search import quantize, top_k
from siterank.llm.unigram import unigram_scores
from siterank.runtime.files import join_path
from siterank.runtime.workspace import checkpoint


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def load_word_tokenizer() -> bpe.Tokenizer:
    """Load the public word-level BPE tokenizer from TOKENIZER_DIR."""
    return bpe.load_tokenizer(bpe.get_tokenizer_path("word_bpe_49k.json"))


def rotating_weight() -> Column:
    """Return a weight that cycles through 1, 2, 3 over sources ordered by name."""
    return (F.col("source_rank") - 1) % 3 + 1


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = spread(read_table(spark, folder, "documents")).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_classifier(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five others by inner product."""
    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = checkpoint(
        embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    )
    return top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5)


def compute_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = load_word_tokenizer()
    encoded_df = bpe.encode(
        spread(read_table(spark, folder, "documents")), tokenizer, packed=True
    )
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names the MIT, Apache or General Public License, and all its licences.

    ``score`` is that of its best match, or 0 without one.
    """
    names = [template.name for template in COMMON_NAMES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(names))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(spread(read_table(spark, folder, "documents"))).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def count_mixture_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mixture with rotating weights."""
    mix = mix_sources(read_table(spark, folder, "documents"), rotating_weight())
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def compute_text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-likelihood under the attention model and word unigram baseline.

    Both models are trained on four fifths of the documents.
    """
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", join_key, _in_fold(1, of=5).alias("held_out"))
    baseline_df = unigram_scores(docs, "held_out")

    tokenizer = load_word_tokenizer()
    encoded_df = checkpoint(
        bpe.encode(spread(docs), tokenizer, packed=True).drop("text")
    )
    model = fit_attention_model(encoded_df.filter(~F.col("held_out")), tokenizer.size)
    scores_df = score_texts(encoded_df, model).groupBy("key")
    scores_df = scores_df.agg(
        F.max("score").alias("score"), F.max("n_tokens").alias("n_subwords")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return baseline_df.join(scores_df, "key").select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "n_subwords"
    )


def repeat_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and report words removed and a checksum of the retained text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalised_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(F.coalesce(F.trim(normalised_text), F.lit("")), 256).alias(
        "kept_sha256"
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"), 3, 0.9)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
