"""An on-disk tokenized corpus that gives a training data loader random access to tokens by position.

A store is a folder of shard files plus a Parquet table, `manifest`, that lists each shard with the
position of its first token. The manifest is written last. Unlisted files are orphans from failed
tasks and are never read. A shard contains, as little-endian 64-bit integers:

    the magic bytes `TOKDAC01`
    the number of documents, and the number of leading documents with a null ID
    the document IDs
    each document's starting token offset, followed by the end offset of the last document
    the token IDs, in the format defined in `addressable_codes`
"""

import uuid
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
)
from tokenizers import Tokenizer

from martwright.llm.addressable_codes import DirectlyAddressableCodes, encode_codes
from martwright.llm.arrays import pack_binary, run_offsets
from martwright.llm.execution import (
    Columns,
    map_batches,
    temporary_tables,
    document_version_hash,
)
from martwright.llm.pieces import (
    BYTE_ALPHABET,
    PieceCache,
    is_single_pretoken,
    broadcast_tokenizer,
)
from martwright.llm.texts import Texts
from martwright.operators.joins import find_hot_keys, join_on_keys

_MAGIC = b"TOKDAC01"
# Positions are matched to shards by an equi-join on chunks of this many tokens.
_CHUNK_TOKENS = 1 << 20

_EncodeFn = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


class Shard(NamedTuple):
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: DirectlyAddressableCodes

    @classmethod
    def open(cls, uri: str) -> "Shard":
        """Memory-map a local shard or fetch a remote one, without decoding it. No Spark session is required."""
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            content = memoryview(file.read_buffer())
        if bytes(content[:8]) != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        values = np.frombuffer(content, "<i8")
        num_docs, num_null_ids = values[1:3]
        doc_ids, offsets, codes = np.split(values[3:], [num_docs, 2 * num_docs + 1])
        return cls(
            pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
            offsets,
            DirectlyAddressableCodes(codes.data),
        )


class TokenStore:
    """A token store in a folder that all executors can access through PyArrow: a shared disk, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._manifest_path = f"{folder}/manifest"
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        self.uri = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toUri()
            .toASCIIString()
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        shard_text_bytes: int = 4 << 20,
    ) -> "TokenStore":
        """Encode the texts with the `tokenizers` library and write them in ascending `doc_id` order.

        Every row becomes a document that ends in `end_id`, so a null or empty text has only that token.
        Rows with a null ID come first, and rows with the same ID are ordered by text hash. Documents
        are never split across shards. Other columns are ignored, an empty input produces a store
        with no shards, and an existing store is never overwritten.
        """
        get_encoder = broadcast_tokenizer(
            self._spark, tokenizer_path, _build_library_encoder
        )
        sort_keys = ["doc_id", "version"]
        texts_df = docs.select(
            col("doc_id").cast("long"), document_version_hash().alias("version"), "text"
        )
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        indexed_df = sorted_df.withColumn("row", monotonically_increasing_id())
        schema = "task int, row long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
        write_shard = partial(_write_shard, self.uri, end_id)

        with temporary_tables(self._spark) as materialize:
            shards_df = materialize(
                map_batches(
                    indexed_df,
                    schema,
                    lambda batch: write_shard(get_encoder(), batch),
                    shard_text_bytes,
                )
            )
            task_totals_df = shards_df.groupBy("task").agg(
                F.sum("n_tokens").alias("n_tokens")
            )
            task_offset = F.sum("n_tokens").over(Window.orderBy("task")) - col(
                "n_tokens"
            )
            offset_in_task = F.sum("n_tokens").over(
                Window.partitionBy("task").orderBy("row")
            ) - col("n_tokens")
            joined_df = shards_df.join(
                task_totals_df.select("task", task_offset.alias("start")), "task"
            )
            manifest_df = joined_df.withColumn(
                "start", col("start") + offset_in_task
            ).drop("task", "row")
            manifest_df.write.parquet(self._manifest_path)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard: `file`, `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and `start`."""
        return self._spark.read.parquet(self._manifest_path)

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, `start` (first token position), `n_tokens` and the packed `ids`."""
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        shards_df = (
            self.manifest().select("file", "start").repartition(num_partitions, "file")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            shards_df, schema, partial(_read_shard, self.uri), batch_bytes=1
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position`. Null and out-of-range positions are dropped."""
        position = col("position")
        start = col("start")
        end = col("start") + col("n_tokens")
        requests_df = positions_df.select(
            position.cast("long"), floor(position / _CHUNK_TOKENS).alias("stretch")
        )
        chunk_ids = sequence(floor(start / _CHUNK_TOKENS), floor(end / _CHUNK_TOKENS))
        shards_df = self.manifest().withColumn("stretch", explode(chunk_ids))
        matched_df = join_on_keys(
            requests_df,
            shards_df,
            ["stretch"],
            "inner",
            hot=find_hot_keys(requests_df, "stretch"),
        )
        matched_df = matched_df.filter((position >= start) & (position < end)).select(
            "file", "start", "position"
        )
        lookup_tokens = partial(_lookup_tokens, self.uri)
        return map_batches(
            matched_df.sortWithinPartitions("position"),
            "position long, token_id long",
            lookup_tokens,
        )


def _build_library_encoder(definition: str) -> _EncodeFn:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode_piece(piece: str) -> bytes:
        if is_single_pretoken(piece):
            token_ids = [
                token.id
                for token in tokenize_word(
                    charmap_decode(piece.encode(), "strict", BYTE_ALPHABET)[0]
                )
            ]
        else:
            token_ids = tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", token_ids).tobytes()

    return partial(PieceCache().encode, encode_piece)


def _write_shard(
    folder: str, end_id: int, encode: _EncodeFn, batch: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encode(Texts.of(batch["text"]))
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_ids = batch["doc_id"]
    index = np.concatenate(
        [[len(doc_ids), doc_ids.null_count], doc_ids.fill_null(0).to_numpy(), offsets]
    )

    partition_id = TaskContext.get().partitionId()
    # The UUID prevents two attempts of a task from writing to the same file.
    file_name = f"shard-{partition_id:05d}-{uuid.uuid4().hex}.dac"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as file:
        file.write(_MAGIC + index.astype("<i8").tobytes() + encode_codes(token_ids))
    entry = (
        partition_id,
        batch["row"][0].as_py(),
        file_name,
        doc_ids[0].as_py(),
        doc_ids[-1].as_py(),
        len(doc_ids),
        len(token_ids),
    )
    return [[value] for value in entry]


def _read_shard(folder: str, batch: pa.RecordBatch) -> Columns:
    (entry,) = batch.to_pylist()
    doc_ids, offsets, tokens = Shard.open(f"{folder}/{entry['file']}")
    return [
        doc_ids,
        entry["start"] + offsets[:-1],
        np.diff(offsets),
        pack_binary(tokens.all(), offsets),
    ]


def _lookup_tokens(folder: str, batch: pa.RecordBatch) -> Columns:
    shard_starts = batch["start"].to_numpy()
    positions = batch["position"].to_numpy()
    tokens_per_shard = [
        Shard.open(f"{folder}/{batch['file'][start].as_py()}").tokens.at(
            positions[start:end] - shard_starts[start]
        )
        for start, end in pairwise(run_offsets(shard_starts))
    ]
    return [positions, np.concatenate(tokens_per_shard)]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
