"""Score texts with an unpruned n-gram language model trained on the corpus itself.

The model is as large as the corpus, so it is never loaded on one machine. The corpus is split into blocks.
Each block sends its distinct n-grams and local counts to hash-partitioned shards, which return the
global counts. The block then builds and traverses the part of the backoff automaton reachable from
its texts. A shard receives each n-gram at most once per block, regardless of its frequency.
With very many shards, requests and replies are routed through relays, as in `parcels`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    pack_binary,
    ranges,
    run_offsets,
    segmented_sum,
    unpack_binary,
)
from martwright.llm.backoff_automaton import BackoffAutomaton, Ngrams, Smoothing
from martwright.llm.execution import (
    Columns,
    MaterializeFn,
    map_batches,
    map_cogroups,
    map_groups,
    store,
    temporary_tables,
)
from martwright.llm.parcels import bins_per_relay
from martwright.llm.texts import Texts

_BLOCK_SCHEMA = "doc_ids array<long>, in_training array<boolean>, texts array<binary>, n_tokens long, train_tokens long"
_REQUEST_SCHEMA = "block long, shard long, hashes binary, counts binary"
_REPLY_SCHEMA = "block long, shard long, counts binary, n_seen long"
_SCORES_SCHEMA = "doc_id long, in_training boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    in_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 2 << 20,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Train an n-gram model of the given `order` on the rows matching `in_training`, and score all rows.

    Texts are tokenized into ASCII-lowercased words followed by an end token; null or empty texts have
    only the end token. N-grams are identified by 63-bit hashes. Duplicate rows and rows with a null
    `doc_id` are included, and a null `in_training` is treated as false. Without training rows, all scores are 0.

    Returns one row per input row, with only these columns: `doc_id`, `in_training`, `n_tokens`,
    `n_known` (in-vocabulary token count), `unigram_score` and `score` (log10 probability under the
    unigram and full models), and `train_tokens` (total training token count).
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", coalesce(in_training, lit(False)).alias("in_training"), "text"
    )
    with temporary_tables(spark) as materialize:
        blocks = map_batches(texts, _BLOCK_SCHEMA, _batch_to_block, block_bytes)
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
        n_tokens, train_tokens = (
            total or 0
            for total in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
        )
        shards = n_tokens // shard_tokens + 1
        counts, shard_stats = zip(
            *[
                _count_corpus_ngrams(blocks, length, shards, materialize)
                for length in range(1, order + 1)
            ]
        )
        vocab_size = shard_stats[0].agg(F.sum("n_seen")).first()[0] or 0

        score_fn = partial(
            _score_block, order, smoothing, train_tokens + vocab_size + 1
        )
        scores = map_cogroups(
            blocks, reduce(DataFrame.union, counts), "block", _SCORES_SCHEMA, score_fn
        )
        return store(scores.withColumn("train_tokens", lit(train_tokens).cast("long")))


class _Stream(NamedTuple):
    """Concatenated token hashes for a block, with an end token after each text."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch | pa.Table) -> "_Stream":
        words = Texts.of(block["texts"][0].values).words()
        tokens = np.insert(words.hashes(), words.offsets[1:], GOLDEN_GAMMA)
        return cls(tokens, words.offsets + np.arange(len(words.offsets)))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for n = 1, 2, ..., with the lowest hash bit cleared.

        Each end token is also the start context of the next text; the last wraps around to the first text.
        """
        # Number of left-context tokens still available to the n-gram ending at each position.
        remaining_context = ranges(
            np.ones(len(self.offsets) - 1, np.int64), np.diff(self.offsets)
        )
        hashes = self.tokens
        while True:
            ends = np.flatnonzero(remaining_context >= 0)
            yield ends, hashes[ends] & ~np.uint64(1)
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + self.tokens)
            remaining_context -= 1


def _batch_to_block(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"]).lowered()
    token_counts = texts.words().counts() + 1
    columns = [
        batch["doc_id"],
        batch["in_training"],
        pack_binary(texts.data, texts.offsets),
    ]
    in_training = batch["in_training"].to_numpy(zero_copy_only=False)
    list_columns = [
        pa.ListArray.from_arrays([0, len(batch)], column) for column in columns
    ]
    return [*list_columns, [token_counts.sum()], [token_counts[in_training].sum()]]


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, shards: int, materialize: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return global training `counts` per block and shard (in ascending hash order), and `n_seen` per shard."""
    stretch = bins_per_relay(shards)
    count_fn = partial(_count_block_ngrams, length, shards, stretch)
    requests = map_batches(
        blocks.select("block", "in_training", "texts"),
        _REQUEST_SCHEMA,
        count_fn,
        batch_bytes=1,
    )
    if stretch == 1:
        replies = totals = materialize(
            map_groups(requests, ["shard"], _REPLY_SCHEMA, _sum_request_counts)
        )
    else:
        requests = materialize(
            requests.withColumn(
                "relay", expr(f"shard * {stretch} + pmod(xxhash64(block), {stretch})")
            )
        )
        merged = map_groups(
            requests, ["relay"], _REQUEST_SCHEMA, partial(_pass_on, shards)
        )
        totals = materialize(
            map_groups(merged, ["shard"], _REPLY_SCHEMA, _sum_request_counts)
        )
        replies = materialize(
            map_cogroups(
                requests,
                totals.withColumnRenamed("block", "relay"),
                "relay",
                _REPLY_SCHEMA,
                _route_replies,
            )
        )
    return (
        replies.withColumn("length", lit(length)),
        totals.select("shard", "n_seen").distinct(),
    )


def _count_block_ngrams(
    length: int, shards: int, stretch: int, block: pa.RecordBatch
) -> Columns:
    stream = _Stream.of(block)
    ends, hashes = next(islice(stream.ngrams(), length - 1, None))
    in_training = np.repeat(
        block["in_training"][0].values.to_numpy(zero_copy_only=False),
        np.diff(stream.offsets),
    )
    tagged_hashes = np.sort(hashes | in_training[ends])
    runs = run_offsets(tagged_hashes >> 1)
    counts = segmented_sum((tagged_hashes & 1).view(np.int64), runs)
    return _requests(
        block["block"][0].as_py(),
        tagged_hashes[runs[:-1]] >> 1,
        counts,
        shards,
        stretch,
    )


def _requests(
    sender_id: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    shards: int,
    stretch: int = 1,
) -> Columns:
    """Partition sorted hashes and their counts into one request per group of `stretch` consecutive shards."""
    group_ids = (((hashes >> 31) * shards) >> 32).view(np.int64) // stretch
    offsets = run_offsets(group_ids)
    return [
        np.full(len(offsets) - 1, sender_id),
        group_ids[offsets[:-1]],
        pack_binary(hashes, offsets),
        _compress_counts(counts, offsets),
    ]


class _MergedRequests:
    """The distinct `hashes` across several requests, with their summed `counts`."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests
        hashes, self._cuts = unpack_binary(requests["hashes"], np.uint64)
        self._order = np.argsort(hashes, kind="stable")
        hashes = hashes[self._order]
        self._runs = run_offsets(hashes)
        self.hashes = hashes[self._runs[:-1]]
        self.counts = segmented_sum(
            _decompress_counts(requests["counts"])[self._order], self._runs
        )

    def replies(self, totals: np.ndarray) -> Columns:
        """Build one reply per request with the `totals` for its hashes. `n_seen` is computed across all requests."""
        counts = np.empty(len(self._order), np.int64)
        counts[self._order] = np.repeat(totals, np.diff(self._runs))
        keys = [self._requests[name].to_numpy() for name in ("block", "shard")]
        return [
            *keys,
            _compress_counts(counts, self._cuts),
            np.full(len(self._requests), np.count_nonzero(totals)),
        ]


def _sum_request_counts(requests: pa.Table) -> Columns:
    merged = _MergedRequests(requests)
    return merged.replies(merged.counts)


def _pass_on(shards: int, requests: pa.Table) -> Columns:
    merged = _MergedRequests(requests)
    return _requests(requests["relay"][0].as_py(), merged.hashes, merged.counts, shards)


def _route_replies(requests: pa.Table, replies: pa.Table) -> Columns:
    return _MergedRequests(requests).replies(
        _decompress_counts(replies.sort_by("shard")["counts"])
    )


def _score_block(
    order: int,
    smoothing: Smoothing,
    unigram_total: int,
    block: pa.Table,
    replies: pa.Table,
) -> Columns:
    stream = _Stream.of(block)
    counts = _decompress_counts(
        replies.sort_by([("length", "ascending"), ("shard", "ascending")])["counts"]
    )
    levels, token_ids = [], None
    lower_order_ids = np.zeros(len(stream.tokens), np.int64)
    for ends, hashes in islice(stream.ngrams(), order):
        sort_indices = np.argsort(hashes)
        ends = ends[sort_indices]
        is_run_start = run_start_mask(hashes[sort_indices])
        ngram_ids = np.zeros_like(lower_order_ids)
        ngram_ids[ends] = np.cumsum(is_run_start) - 1
        token_ids = ngram_ids if token_ids is None else token_ids
        positions = ends[is_run_start]
        level_counts, counts = np.split(counts, [len(positions)])
        levels.append(
            Ngrams(
                level_counts,
                token_ids[positions],
                lower_order_ids[positions - 1],
                lower_order_ids[positions],
            )
        )
        lower_order_ids = ngram_ids

    unigram_probs = (levels[0].counts + 1) / unigram_total
    log_probs = BackoffAutomaton(
        levels, unigram_probs, token_ids[-1], smoothing
    ).traverse(token_ids)
    return [
        block["doc_ids"][0].values,
        block["in_training"][0].values,
        np.diff(stream.offsets),
        segmented_sum(levels[0].counts[token_ids] > 0, stream.offsets),
        segmented_sum(np.log10(unigram_probs)[token_ids], stream.offsets, np.float64),
        segmented_sum(log_probs, stream.offsets, np.float64),
    ]


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each segment of `counts`. Most counts are 0 or 1, so they compress to under a byte each."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(counts[start:end].tobytes())
        for start, end in pairwise(offsets)
    ]


def _decompress_counts(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(
            map(zstandard.ZstdDecompressor().decompress, column.to_pylist())
        ),
        np.int64,
    )
