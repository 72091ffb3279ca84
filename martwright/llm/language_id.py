"""Compression-based language identification: a text compresses best with its own language's dictionary."""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.arrays import lengths_to_offsets, segmented_sum
from martwright.llm.execution import Columns, with_batch_columns
from martwright.llm.texts import Texts

UNDETERMINED = "und"
# Bounds the total size of the per-language models, which every executor holds in memory.
MAX_LANGUAGES = 256

# Compress blocks independently: in a long text, its own earlier content would outweigh any language dictionary.
_BLOCK_BYTES = 1024
# Zstandard skips a block's last bytes when matching, and stores short blocks raw unless compression saves enough.
_BLOCK_PADDING = bytes(32)
# Negative levels disable entropy coding of literals, so size differences come only from dictionary matches.
_COMPRESSION_LEVEL = -1


def select_labelled_texts(docs: DataFrame) -> DataFrame:
    """Select `lang` and `text` where both are non-null. Raise if there are more than `MAX_LANGUAGES` labels."""
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    return (
        docs.select("lang", "text").dropna().withColumn("text", make_valid_utf8("text"))
    )


def learn_dictionaries(
    docs: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Build a raw-content dictionary per `lang` from its top lowercase words, in ascending document frequency.

    Each dictionary is trained on at most `sample_size` whole texts. Sampling is hash-based, so
    duplicates count once and the sample doesn't depend on partitioning. Rows with no label or no
    words are ignored.
    """
    texts = select_labelled_texts(docs).withColumn("key", xxhash64("text"))
    sample_keys = texts.groupBy("lang", pmod("key", lit(sample_size))).agg(
        F.min("key").alias("key")
    )
    # At most `MAX_LANGUAGES * sample_size` keys are broadcast.
    sample = texts.join(
        broadcast(sample_keys), ["lang", "key"], "left_semi"
    ).dropDuplicates(["lang", "key"])
    # Scripts without spaces yield 64-character chunks instead of words.
    word = explode(
        array_distinct(regexp_extract_all(lower("text"), lit(r"\S{1,64}"), 0))
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    entries = sort_array(collect_list(struct("filled", "word")), asc=False)
    dictionaries = (
        sample.select("lang", word.alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("filled") <= dictionary_bytes)
        .groupBy("lang")
        .agg(array_join(entries.word, " "))
    )
    return {
        lang: f" {content}".encode() for lang, content in sorted(dictionaries.collect())
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Add `lang_pred` (the language whose dictionary compresses the text best), `score` and `rejected`.

    The score is the margin, from 0 to 1: the relative size reduction over the second-best result,
    which may be the no-dictionary baseline. A text with a margin below `min_margin` is rejected but
    still gets the best language, with ties broken by name. If a text is null or has no letters, or
    `dictionaries` is empty, the row is labelled `und`, scores 0 and is rejected.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], object)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        tuple(dictionaries[lang] for lang in languages[:-1])
    )

    def classify(batch: pa.RecordBatch) -> Columns:
        if not broadcast_dicts.value:
            return [[value] * len(batch) for value in (UNDETERMINED, 0.0, True)]
        sizes = compressed_sizes(
            Texts.of(pc.utf8_lower(batch["text"])), (*broadcast_dicts.value, b"")
        )
        best_lang_ids = sizes[:-1].argmin(axis=0)
        row_ids = np.arange(len(batch))
        best_sizes = sizes[best_lang_ids, row_ids]
        sizes[best_lang_ids, row_ids] = sizes[-1]
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        margins = (
            np.maximum(1 - best_sizes / np.maximum(sizes.min(axis=0), 1), 0)
            * has_letter
        )
        return [
            languages[np.where(has_letter, best_lang_ids, -1)],
            margins,
            ~has_letter | (margins < min_margin),
        ]

    text = make_valid_utf8("text").alias("text")
    return with_batch_columns(
        docs, [text], "lang_pred string, score double, rejected boolean", classify
    )


def compressed_sizes(texts: Texts, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per dictionary and one column per text."""
    data = texts.data.tobytes()
    blocks = [
        b" " + data[block_start : min(block_start + _BLOCK_BYTES, end)] + _BLOCK_PADDING
        for start, end in pairwise(texts.offsets.tolist())
        for block_start in range(start, end, _BLOCK_BYTES)
    ]
    offsets = lengths_to_offsets(-(-np.diff(texts.offsets) // _BLOCK_BYTES))
    sizes = (
        np.fromiter(map(len, map(codec.compress, blocks)), np.int64)
        for codec in _build_compressors(dictionaries)
    )
    return np.array([segmented_sum(block_sizes, offsets) for block_sizes in sizes])


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    # Short matches matter here, and fixed frame overhead would only reduce the margins.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=max(map(len, dictionaries)),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors
