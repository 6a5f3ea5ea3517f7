"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve the input columns, including any extra ones. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from shelfline.llm import jobs
from shelfline.llm.decontamination import drop_contaminated
from shelfline.llm.documents import unpack_doc_columns
from shelfline.llm.quality import drop_low_quality
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.substrings import remove_duplicate_substrings
from shelfline.scratch import materialize_and_release


def _packed(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in ``row`` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier, scoring rows independently. Null text counts as empty."""
    return drop_low_quality(
        docs, jobs.fit_corpus_quality_model(spark, sf_dir), jobs.MIN_QUALITY
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and update ``n_chars``.

    Documents that lose all their words are dropped. Documents with nothing removed, such as those
    without a text or an id, are returned unchanged.
    """
    deduped = remove_duplicate_substrings(_packed(docs), jobs.SUBSTRING_DEDUP_CONFIG)
    is_unchanged = col("n_removed") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_doc_columns(
        deduped.where(is_unchanged | (col("n_removed") < col("n_words"))), **updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE ``token_ids``, the token count, and digests of the ids and the decoded text.

    Null text produces no tokens. Existing columns with the same names are overwritten.
    """
    names = ("text", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    return unpack_doc_columns(
        jobs.with_token_digests(_packed(docs)), **{name: col(name) for name in names}
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared directory."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
