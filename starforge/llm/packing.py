"""Pack pieces of tokenized documents into as few fixed-size sequences as possible.

Only the length histogram is collected to the driver. The resulting plan is a table of slots, and each
piece is joined to its slot by its global rank. Packing is therefore global, not per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import draw
from starforge.llm.packing_plan import PackingPattern, plan_sequences
from starforge.operators.ordering import assign_sequential_keys
from starforge.runtime import checkpoint
from starforge.schemas import report_frame

_SLOT_SCHEMA = dict.fromkeys(
    (
        "length",
        "first_rank",
        "last_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ),
    "bigint",
)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with a `doc_id`, a `piece` and a `length`.

    Every row gets a unique position, including duplicates, and empty input returns no rows. Pieces of equal
    length are assigned in a pseudorandom order set by `seed`. A length that isn't between 1 and `capacity`
    raises `ValueError`. Existing `sequence_id` and `offset` columns are replaced; all others pass through.
    """
    prepared = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("whole"),
            F.when(F.col("length").between(1, capacity), F.col("length")).alias(
                "length"
            ),
            draw("doc_id", "piece", seed=seed).alias("turn"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    histogram = dict(prepared.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Nearly every pattern exhausts a length, so the slot count is a small multiple of the capacity.
    slots = report_frame(
        pieces.sparkSession,
        _generate_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    ranked = assign_sequential_keys(prepared, ["length", "turn", "row_no"], "rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        "whole.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` per `sequence_id`, with its pieces' start `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot with its range of piece ranks for each length in each pattern. Ranks increase with length."""
    slots = []
    for pattern, first_sequence in zip(
        patterns, accumulate((p.sequences for p in patterns), initial=0)
    ):
        offset = 0
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            slots.append((length, first_sequence, offset, count, pattern.sequences))
            offset += length * count
    rank = 0
    for length, first_sequence, offset, count, sequence_count in sorted(slots):
        yield length, rank + 1, rank + count * sequence_count, count, first_sequence, offset
        rank += count * sequence_count
