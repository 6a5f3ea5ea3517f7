"""Jobs that run each operator with its production settings on a directory of exported corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and
``conversations`` (conv_id, turn, role, text). Jobs that train a model hold out one fold of the
documents and flag it in the output so that accuracy can be evaluated.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shelfline.llm import bpe
from shelfline.llm.decontamination import flag_contaminated
from shelfline.llm.documents import in_fold, sanitize_text
from shelfline.llm.embedding_dedup import cluster_embeddings
from shelfline.llm.language import fit_language_model, identify_language
from shelfline.llm.quality import QualityModel, fit_quality_model, score_quality
from shelfline.llm.simhash import cluster_by_simhash
from shelfline.llm.substrings import remove_duplicate_substrings
from shelfline.llm.suffix_trees import SuffixTreeConfig
from shelfline.llm.token_counts import count_tokens, read_piece_scores
from shelfline.llm.toxicity import fit_toxicity_model, score_toxicity

MIN_TOXICITY, MIN_QUALITY = 0.3, 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SUBSTRING_DEDUP_CONFIG = SuffixTreeConfig(min_words=13)
MIN_COSINE = 0.93
PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_held_out_quarter = in_fold(4, 2)
_held_out_third = in_fold(3, 1)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``corpus_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of flagged clauses."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels").where(
        ~_held_out_quarter("doc_id")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        _held_out_quarter("doc_id").alias("held_out"),
        "score",
        (col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
        "abuse_weight",
        size("clauses").alias("n_clauses"),
    )


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the held-out third."""
    labels = read_corpus_table(spark, corpus_dir, "labels").where(
        ~_held_out_third("doc_id")
    )
    return fit_quality_model(read_corpus_table(spark, corpus_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is good enough to train on."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_quality(docs, fit_corpus_quality_model(spark, sf_dir)).select(
        "doc_id",
        _held_out_third("doc_id").alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's most probable segmentation."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    token_counts = count_tokens(docs, read_piece_scores(tokenizer_path(PIECE_FILE)))
    return token_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its cluster."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    clusters = cluster_by_simhash(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings and return per-document word counts and a digest of retained words."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    retained_text = trim(regexp_replace(sanitize_text("text"), r"\s{2,}|[\t-\r]", " "))
    return remove_duplicate_substrings(docs, SUBSTRING_DEDUP_CONFIG).select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    flagged = flag_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "matched_words", "coverage"
    )


def near_parallel_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors within each label, returning their links, cluster and representative flag."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return cluster_embeddings(vectors, MIN_COSINE, scope_column="label")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out quarter."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~_held_out_quarter("doc_id")))
    return identify_language(docs, model).select(
        "doc_id", _held_out_quarter("doc_id").alias("held_out"), "lang_pred", "score"
    )


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """BPE-encode the texts and add ``n_tokens`` and digests of the token ids and decoded bytes."""
    tokenizer = bpe.read_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    token_ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return bpe.encode(docs, tokenizer, round_trip=True).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(token_ids_csv, 256),
            "decoded_sha256": sha2("decoded_bytes", 256),
        }
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    tokens = with_token_digests(read_corpus_table(spark, sf_dir, "documents"))
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
