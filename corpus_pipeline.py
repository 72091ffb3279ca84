"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, so they can be skipped or run independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from martwright.llm import bpe
from martwright.llm.decontamination import flag_contaminated
from martwright.llm.execution import store
from martwright.llm.language_id import identify_languages, learn_dictionaries
from martwright.llm.near_duplicates import remove_near_duplicates
from martwright.llm.queries import read_table
from martwright.llm.recompression import remove_repeated_passages


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on the labelled documents and drop those without a confident match.

    Null texts and texts with no letters are also dropped. If no document is labelled, all are dropped.
    """
    predictions = identify_languages(
        _pack_extra_columns(docs), learn_dictionaries(docs)
    )
    return _unpack_extra_columns(predictions.filter("NOT rejected"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest `doc_id` per cluster.

    Rows with no words or a null id are not clustered and are always kept. If several rows share the
    retained id, all of them are kept.
    """
    return _unpack_extra_columns(
        remove_near_duplicates(_pack_extra_columns(docs)), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, dropping documents that lose all their words.

    `n_chars` is recomputed for shortened texts. Other rows, including those with null text, are unchanged.
    """
    deduplicated = remove_repeated_passages(_pack_extra_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    is_shortened = col("n_removed") > 0
    overrides = {"text": when(is_shortened, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = when(is_shortened, length("kept_text")).otherwise(
            col("others.n_chars")
        )
    return _unpack_extra_columns(deduplicated, docs, **overrides)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged.filter("NOT contaminated"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with BPE, adding or replacing `ids` (packed token ids), `n_tokens` and `round_trips`.

    `round_trips` is true if decoding reproduces the text. Null text is encoded as an empty string.
    """
    encoded = bpe.encode(_pack_extra_columns(docs), round_trip=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return _unpack_extra_columns(
        encoded, docs, ids=col("ids"), n_tokens=col("n_tokens"), round_trips=round_trips
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack all columns but `text` into `others` so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_extra_columns(
    rows: DataFrame, original_df: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of `original_df`, replacing or appending `overrides`. Names match case-insensitively."""
    columns = {
        name.lower(): col("others")[name].alias(name) for name in original_df.columns
    } | {"text": col("text")}
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in overrides.items()}
        ).values()
    )
