"""Turn documents into pieces of token ids that each fit one training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.arrays import make_batch_udf
from starforge.llm.columns import utf8

# Ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_BYTES = 4
# So many texts are encoded together, each of their distinct words once.
ENCODE_BATCH_SIZE = 2000
# Together they bound the word cache of a Python worker to about 120 MB.
CACHED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 32

# Latin-1 letters, which no Unicode normal form changes, and the punctuation that may follow them.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = (
    "It's  two Words,\n\tthen 42 MORE!! Étés: x-ray (done) a.b. End... ".encode()
)


class Encoder:
    """Encodes texts to packed ids.

    If the tokenizer ignores spacing and case and sets punctuation apart, a text's ids are those of its
    words in a row. Most words of a corpus are repeats, so each is then encoded once and looked up after.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core; the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._is_word_wise = self._whole([_PROBE_TEXT.decode()]) == self._word_by_word(
            [_PROBE_TEXT]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of texts in valid UTF-8."""
        return (
            self._word_by_word(texts)
            if self._is_word_wise
            else self._whole(list(map(bytes.decode, texts)))
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).cast(pa.string())
        )
        words = split.values.dictionary_encode()
        stems, marks = pc.extract_regex(words.dictionary, _PLAIN_WORD_PATTERN).flatten()
        parts = pc.coalesce(pc.utf8_lower(stems), words.dictionary), marks.fill_null("")
        ids = pc.binary_join_element_wise(*map(self._look_up, parts), b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, distinct))
        new = [position for position, known in enumerate(ids) if known is None]
        for position, encoded in zip(
            new, self._whole(distinct[new].tolist()), strict=True
        ):
            ids[position] = encoded
            # Frequent words turn up early, so a full cache keeps what it has.
            if (
                len(self._known) < CACHED_WORDS
                and len(distinct[position]) <= MAX_CACHED_WORD_LENGTH
            ):
                self._known[distinct[position]] = encoded
        return pa.array(ids, pa.binary()).take(coded.indices)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Per piece: `doc_id`, `piece` from 0, `start` among its document's ids, `length` and the packed `ids`.

    A document is its text's ids followed by `end_id`, and is cut only if it exceeds `capacity`. So a null
    or empty text is one piece of one id. Repeated rows are tokenized each time. The tokenizer file is read
    where this function is called and sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    ending = struct.pack("<I", end_id)
    step = capacity * TOKEN_ID_BYTES

    def cut(texts: Sequence[bytes]) -> list[list[bytes]]:
        # A worker keeps a broadcast value from task to task, and with it the encoder and its words.
        state = shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        documents = (ids + ending for ids in state["encoder"].encode(texts))
        return [
            [ids[start : start + step] for start in range(0, len(ids), step)]
            for ids in documents
        ]

    encoded = make_batch_udf(cut, "array<binary>", ENCODE_BATCH_SIZE)(
        utf8(F.make_valid_utf8("text"))
    )
    pieces = docs.select("doc_id", encoded.alias("pieces"))
    return pieces.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN_ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )
