"""Shuffle large numbers of small records by packing each batch into one row (a *parcel*) per target bin.

Spark then groups the parcels by bin, amortizing its per-row overhead over many records. With more bins
than a batch can fill, parcels would shrink to single records. In that case the shuffle runs in two stages:
a *relay* merges parcels from many batches for a range of bins, then repartitions them into the final bins.
"""

from collections.abc import Callable
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martwright.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    segmented_sum,
    unpack_binary,
)
from martwright.llm.execution import Columns, map_groups
from martwright.llm.texts import Texts

# `size` is the total byte length of the records' spans. The optional `payload` holds those bytes.
PARCELS = "bin long, size long, records binary, payload binary"
MOST_DIRECT_BINS = 1 << 14


def bins_per_relay(n_bins: int) -> int:
    """Return the number of bins each relay handles, or 1 if no relay stage is needed."""
    return 1 if n_bins <= MOST_DIRECT_BINS else isqrt(n_bins) + 1


class BinRouter:
    """Hash-partitions records into `n_bins` bins using `hash_fn`.

    Records are a structured array of dtype `kind`, with `start` and `end` fields delimiting a text span.
    """

    def __init__(
        self, kind: np.dtype, hash_fn: Callable[[np.ndarray], np.ndarray], n_bins: int
    ) -> None:
        self._kind = kind
        self._address = hash_fn
        self._bins = n_bins
        self.stretch = bins_per_relay(n_bins)

    def send(self, records: np.ndarray, payload: pa.Array | None = None) -> Columns:
        """Pack records into `PARCELS` columns. Pass the parcels through `relayed` to assign their final bins."""
        return _pack_records(
            records, self._address(records) % self._bins // self.stretch, payload
        )

    def relayed(self, parcels: DataFrame) -> DataFrame:
        """Repartition parcels into their final bins if a relay stage is needed.

        Each bin range is salted across as many relays as it has bins. An optional `ways` column
        overrides that number to handle skew.
        """
        if self.stretch == 1:
            return parcels
        n_salts = col("ways") if "ways" in parcels.columns else lit(self.stretch)
        salted = parcels.withColumn("salt", pmod(xxhash64("records"), n_salts))
        return map_groups(salted, ["bin", "salt"], PARCELS, self._pass_on)

    def _pass_on(self, parcels: pa.Table) -> Columns:
        records = unpack_records(parcels, self._kind)
        payload = None
        if not parcels["payload"].null_count:
            texts = unpack_payload(parcels, records)
            payload = pack_binary(texts.data, texts.offsets)
        return _pack_records(records, self._address(records) % self._bins, payload)


def unpack_records(parcels: pa.Table, kind: np.dtype) -> np.ndarray:
    buffers = [b"", *_decompress_column(parcels["records"])]
    matrix = np.concatenate(
        [
            np.frombuffer(buffer, np.uint8).reshape(kind.itemsize, -1)
            for buffer in buffers
        ],
        axis=1,
    )
    return np.ascontiguousarray(matrix.T).reshape(-1).view(kind)


def unpack_payload(parcels: pa.Table, records: np.ndarray) -> Texts:
    """Return the text of each record, given the output of `unpack_records` for the same parcels."""
    data = np.frombuffer(b"".join(_decompress_column(parcels["payload"])), np.uint8)
    return Texts(data, lengths_to_offsets(records["end"] - records["start"]))


def _pack_records(
    records: np.ndarray, bins: np.ndarray, payload: pa.Array | None
) -> Columns:
    order = np.argsort(
        bins.astype(np.min_scalar_type(bins.max(initial=0))), kind="stable"
    )
    records = records.take(order)
    bins = bins[order].astype(np.int64)
    bin_offsets = run_offsets(bins)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Byte-shuffle to improve compression: bytes at the same position in adjacent records tend to be similar.
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    packed = [
        compress(matrix[start:end].T.tobytes()) for start, end in pairwise(bin_offsets)
    ]
    payloads = [None] * len(packed)
    if payload is not None:
        data, offsets = unpack_binary(payload.take(order))
        payloads = [
            compress(data[start:end]) for start, end in pairwise(offsets[bin_offsets])
        ]
    return [
        bins[bin_offsets[:-1]].tolist(),
        segmented_sum(records["end"] - records["start"], bin_offsets).tolist(),
        packed,
        payloads,
    ]


def _decompress_column(column: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
