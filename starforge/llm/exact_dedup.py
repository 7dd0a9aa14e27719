"""Whitespace-insensitive exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its `recipe`, the ordered list of
its chunk IDs. A chunk ID is a fingerprint verified against the chunk's bytes, so equal recipes imply
equal texts even when hashes collide. Distinct chunks are shuffled once for this verification;
full documents are never shuffled for comparison.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starforge.llm.arrays import HASH_MULTIPLIER, make_row_udf
from starforge.llm.columns import null_to_empty, utf8
from starforge.llm.groups import (
    document_key,
    mark_group_survivors,
    filter_kept_documents,
)
from starforge.operators.joins import null_safe_join
from starforge.runtime import checkpoint

WHITESPACE = b" \t\n\x0b\x0c\r"
_HASH_WINDOW_BYTES = 8


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits after 8-byte windows hashing to the lowest `1 / spacing` of the range.

    Chunks are `shortest` to `longest` bytes long. The final chunk and the remainder of a forced split may be shorter.
    """

    spacing: int = 1024
    shortest: int = 256
    longest: int = 8192
    fingerprint_bytes: int = 16

    def cut(self, content: bytes) -> list[bytes]:
        windows = np.ndarray(
            max(len(content) - _HASH_WINDOW_BYTES, 0), "<u8", content, strides=1
        )
        candidates = (
            np.flatnonzero(windows * HASH_MULTIPLIER < 2**64 // self.spacing)
            + _HASH_WINDOW_BYTES
        )
        boundaries = [0]
        for end in [*candidates.tolist(), len(content)]:
            if end - boundaries[-1] >= self.shortest or end == len(content):
                boundaries += [
                    *range(boundaries[-1] + self.longest, end, self.longest),
                    end,
                ]
        return [content[start:end] for start, end in pairwise(boundaries)]

    def fingerprint(self, chunk: bytes) -> bytes:
        return xxh3_128_digest(chunk)[: self.fingerprint_bytes]

    def chunks(self, text: bytes) -> list[tuple[bytes, bytes]]:
        return [
            (self.fingerprint(chunk), chunk)
            for chunk in self.cut(text.translate(None, WHITESPACE))
        ]

    def describe(self, text: bytes) -> tuple[list[bytes], str]:
        content = text.translate(None, WHITESPACE)
        return (
            list(map(self.fingerprint, self.cut(content))),
            hashlib.sha256(content).hexdigest(),
        )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `recipe` and `key` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace. The longest text is kept, with
    ties broken by lowest ID (nulls last). Exactly one row per group is kept, even among identical rows.
    Null, empty and blank texts form one group. Long texts simply have longer recipes, and empty input
    produces no rows.
    """
    fingerprint_udf = make_row_udf(
        chunker.describe, "struct<fingerprints:array<binary>,text_sha256:string>"
    )
    hashed_df = docs.select(
        document_key("text"),
        F.length(null_to_empty("text")).alias("length"),
        fingerprint_udf(utf8("text")).alias("found"),
    )
    df = checkpoint(
        hashed_df.select(
            "key", "length", "found.*", F.monotonically_increasing_id().alias("row_no")
        )
    )
    df = _resolve_hash_collisions(df, docs, chunker).withColumn(
        "recipe", F.struct("fingerprints", "variants")
    )
    return mark_group_survivors(df, "recipe", -F.col("length")).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "recipe", "key"
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, chunker))


def _resolve_hash_collisions(
    df: DataFrame, docs: DataFrame, chunker: Chunker
) -> DataFrame:
    """Check all fingerprints for collisions, and add a `variants` column that numbers the colliding chunks."""
    chunk_udf = make_row_udf(
        chunker.chunks, "array<struct<fingerprint:binary,content:binary>>"
    )
    chunks_df = (
        docs.select(document_key("text"), chunk_udf(utf8("text")).alias("chunks"))
        .select("key", F.posexplode("chunks").alias("position", "chunk"))
        .select("key", "position", "chunk.*")
    )
    chunk_cols = ["fingerprint", "content"]
    collisions_df = checkpoint(
        chunks_df.select(*chunk_cols)
        .distinct()
        .groupBy("fingerprint")
        .count()
        .filter("count > 1")
    )
    if collisions_df.isEmpty():
        return df.withColumn(
            "variants", F.lit(None).cast("array<struct<position:int,variant:int>>")
        )

    affected_df = checkpoint(chunks_df.join(collisions_df, "fingerprint", "left_semi"))
    variant = F.row_number().over(Window.partitionBy("fingerprint").orderBy("content"))
    numbered_df = null_safe_join(
        affected_df,
        affected_df.select(*chunk_cols).distinct().withColumn("variant", variant),
        chunk_cols,
    )
    variants = F.sort_array(F.collect_set(F.struct("position", "variant")))
    return null_safe_join(
        df, numbered_df.groupBy("key").agg(variants.alias("variants")), ["key"], "left"
    )
