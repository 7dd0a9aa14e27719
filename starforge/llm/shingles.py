"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Shingle hashes are partitioned into shards as binary payloads of about nine bytes per shingle, and
counted per shard. Most shingles occur in only one text. These unshared shingles never contribute to
an overlap, so only their total weight is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    HASH_MULTIPLIER,
    decode_lowercase,
    make_row_udf,
    slices,
    hash_words,
)
from starforge.llm.groups import get_shuffle_partitions
from starforge.runtime import measure
from starforge.storage.scratch import Materializer

# Approximate bytes of input text per partitioning block and per shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
# Weights are fixed-point integers with this scale, so their sums are order-independent.
WEIGHT_SCALE = 1024

# Common shingles are salted across all shards to avoid skew. They are detected from a sample, so
# sampling affects load balancing but never the counts.
SAMPLE_TEXT_COUNT = 1000
MIN_SAMPLE_FRACTION = 4e-5
COMMON_SHINGLE_MIN_HITS = 5
MAX_COMMON_SHINGLES = 1_000_000

# An entry records a shingle's term frequency in a text. Each text also emits one header entry, with its
# node in `shingle` and its negated total shingle count in `occurrences`.
_ENTRY_DTYPE = np.dtype(
    [("shingle", "<i8"), ("text_no", "<i8"), ("occurrences", "<i4")]
)


def count_shingles(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of lowercased `size`-word shingles, and their counts.

    A text with fewer words, or none, produces a single shingle.
    """
    words = hash_words(decode_lowercase(text).encode())
    width = min(size, len(words))
    hashes = np.ones(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return np.unique(hashes.view(np.int64), return_counts=True)


def build_candidate_vectors(
    texts: DataFrame,
    row_count: int,
    byte_count: int,
    size: int,
    min_shared: float,
    rare_share: float,
    keep: Materializer,
) -> DataFrame:
    """Build a vector for each distinct text that shares at least `min_shared` of its weight with other texts.

    `texts` has `row_count` rows, `byte_count` bytes of binary `text`, and a `node` shared by identical texts.
    A vector holds its shared `shingles`, their `weights`, the sum of those weights as `shared`, the `total`
    weight including unshared shingles, and its `rarity`, the mean weight per occurrence.

    A weight is the term frequency times `1 + ln((1 + text count) / (1 + document frequency))`. Exact
    duplicates count once, and document frequency is floored at `rare_share` of the texts, so that heavy
    copying doesn't reduce a text's similarity to its edited versions.
    """
    shard_count = max(
        get_shuffle_partitions(texts.sparkSession), byte_count // SHARD_BYTES
    )
    processor = _ShardProcessor(
        size, shard_count, _find_common_shingles(texts, row_count, size)
    )
    entries = keep(processor.counted_entries(texts))
    occurrences = F.col("occurrences")
    doc_freq = F.coalesce("holders", "all_holders")
    is_header = occurrences < 0
    text_count = measure(entries, texts=F.count_if(is_header))["texts"]
    # At most `MAX_COMMON_SHINGLES` rows, so this is safe to broadcast.
    common_freqs = (
        entries.filter("holders IS NULL")
        .groupBy("shingle")
        .agg(F.count("*").alias("all_holders"))
    )

    def compute_idf(doc_freq: Column) -> Column:
        clamped_freq = F.greatest(doc_freq, F.lit(rare_share * text_count))
        return F.floor(
            WEIGHT_SCALE * (1 + F.log((1 + text_count) / (1 + clamped_freq))) + 0.5
        )

    weighted = entries.join(F.broadcast(common_freqs), "shingle", "left").filter(
        is_header | (doc_freq > 1)
    )
    weighted = weighted.withColumn(
        "weight", F.when(~is_header, occurrences * compute_idf(doc_freq))
    )
    # The header's negated total plus the shared counts equals the negated count of unshared occurrences.
    total = F.sum("weight") - F.sum(occurrences) * compute_idf(F.lit(1))
    text_stats = weighted.groupBy("text_no").agg(
        F.max(F.when(is_header, F.col("shingle"))).alias("node"),
        F.sum("weight").alias("shared"),
        total.alias("total"),
        (total / -F.min(occurrences)).alias("rarity"),
    )
    candidates = text_stats.filter(F.col("shared") >= min_shared * F.col("total"))
    grouped = (
        weighted.filter(~is_header)
        .join(candidates, "text_no")
        .groupBy(*candidates.columns)
        .agg(F.collect_list(F.struct("shingle", "weight")).alias("entries"))
    )
    vectors = grouped.withColumns(
        {"shingles": F.col("entries.shingle"), "weights": F.col("entries.weight")}
    )
    return keep(vectors.drop("text_no", "entries"))


def _find_common_shingles(texts: DataFrame, row_count: int, size: int) -> np.ndarray:
    fraction = min(max(SAMPLE_TEXT_COUNT / max(row_count, 1), MIN_SAMPLE_FRACTION), 1.0)
    shingles_udf = make_row_udf(
        lambda text: count_shingles(text, size)[0], "array<bigint>"
    )
    sample = texts.sample(fraction, seed=0).select(
        shingles_udf("text").alias("shingles")
    )
    hits = (
        sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    )
    common = (
        hits.filter(F.col("count") >= COMMON_SHINGLE_MIN_HITS)
        .orderBy(F.desc("count"))
        .limit(MAX_COMMON_SHINGLES)
    )
    return common.toArrow()["shingle"].to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Serialize entries grouped by byte position. Most of the resulting runs are constant and compress well."""
    return entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes()


def _deserialize_entries(payload: bytes) -> bytes:
    return (
        np.frombuffer(payload, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1).T.tobytes()
    )


@dataclass(frozen=True, eq=False)
class _ShardProcessor:
    shingle_size: int
    shard_count: int
    common: np.ndarray

    def counted_entries(self, texts: DataFrame) -> DataFrame:
        """Return entries for distinct texts, minus unshared shingles. `holders` is null for common shingles."""
        # Sort so that a retried task assigns the same text numbers.
        deduplicated = (
            texts.select("node", "text")
            .dropDuplicates(["node"])
            .sortWithinPartitions("node")
        )
        numbered = deduplicated.withColumn("text_no", F.monotonically_increasing_id())
        payloads = numbered.mapInArrow(self._deal, "shard int, parcel binary")
        by_shard = payloads.repartitionById(self.shard_count, "shard").groupBy("shard")
        return by_shard.applyInArrow(
            lambda shard: self._count(shard),
            "shingle bigint, text_no bigint, occurrences int, holders bigint",
        )

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, block_bytes = [], 0
        for node, text, text_no in (
            row
            for batch in batches
            for part in slices(batch.columns)
            for row in zip(*part)
        ):
            shingles, counts = count_shingles(text, self.shingle_size)
            entries = np.empty(len(shingles) + 1, _ENTRY_DTYPE)
            entries["text_no"], entries["shingle"][1:], entries["occurrences"][1:] = (
                text_no,
                shingles,
                counts,
            )
            entries[0] = node, text_no, -counts.sum()
            block.append(entries.tobytes())
            block_bytes += len(text)
            if block_bytes >= BLOCK_BYTES:
                yield self._parcels(block)
                block, block_bytes = [], 0
        if block:
            yield self._parcels(block)

    def _parcels(self, block: list[bytes]) -> pa.RecordBatch:
        entries = np.frombuffer(b"".join(block), _ENTRY_DTYPE)
        salt = (
            entries["text_no"].view(np.uint64)
            * HASH_MULTIPLIER
            * _is_in(entries["shingle"], self.common)
        )
        shard_ids = (
            (entries["shingle"].view(np.uint64) + salt) >> 32
        ) * self.shard_count >> 32
        shard_ids = shard_ids.astype(np.min_scalar_type(self.shard_count))
        sizes = np.bincount(shard_ids)
        nonempty_ids = np.flatnonzero(sizes)
        parts = np.split(
            entries.take(np.argsort(shard_ids, kind="stable")),
            np.cumsum(sizes[nonempty_ids])[:-1],
        )
        return pa.record_batch(
            {
                "shard": nonempty_ids.astype(np.int32),
                "parcel": list(map(_serialize_entries, parts)),
            }
        )

    def _count(self, shard: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(
                _deserialize_entries(payload.as_py()) for payload in shard["parcel"]
            ),
            _ENTRY_DTYPE,
        )
        sorted_shingles = np.sort(entries["shingle"])
        shared_shingles = np.append(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
            self.common,
        )
        entries = entries[
            (entries["occurrences"] < 0) | _is_in(entries["shingle"], shared_shingles)
        ]
        _, indices, doc_freq = np.unique(
            entries["shingle"], return_inverse=True, return_counts=True
        )
        doc_freq = pa.array(
            doc_freq[indices], mask=_is_in(entries["shingle"], self.common)
        )
        return pa.table(
            {
                **{name: entries[name] for name in _ENTRY_DTYPE.names},
                "holders": doc_freq,
            }
        )
