"""Predefined queries that run the corpus operators on a data directory, returning digests of texts and token ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from martwright.llm import bpe
from martwright.llm.chat import format_chats
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.language_id import identify_languages, learn_dictionaries
from martwright.llm.lm_scoring import score_documents
from martwright.llm.near_duplicates import JaccardSimilarity, group_near_duplicates
from martwright.llm.quality import assess_quality, learn_language_profiles
from martwright.llm.recompression import remove_repeated_passages
from martwright.llm.suffix_dedup import remove_repeated_bytes
from martwright.llm.token_store import TokenStore
from martwright.runtime import new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def addressable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, length and checksum."""
    token_store = TokenStore(spark, new_scratch_path(spark, "tokens")).write(
        read_table(spark, data_dir)
    )
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    flagged = flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are an earlier snapshot of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document."""
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% and holding out the rest to measure accuracy."""
    docs = read_table(spark, data_dir).withColumn("held_out", _assign_fold(5) == 0)
    predictions = identify_languages(
        docs, learn_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds and an add-one unigram baseline."""
    return score_documents(
        read_table(spark, data_dir), in_training=_assign_fold(7) != 2
    ).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    return bpe.encode(read_table(spark, data_dir), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality by length, repetition and distance from language profiles learned from the corpus."""
    docs = read_table(spark, data_dir)
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assessed = assess_quality(docs, learn_language_profiles(docs))
    return assessed.select(
        "doc_id",
        *base_cols,
        "kept",
        "reference_lang",
        "class_distance",
        "word_distance",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using an 85% Jaccard threshold on three-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir), JaccardSimilarity(words=3, percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its `doc_id`, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
