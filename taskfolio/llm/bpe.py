"""Byte-pair encoding and decoding of full documents, with long texts distributed across tasks.

Long texts are recursively split at the midpoint, ignoring token boundaries. The leaves are encoded
in parallel and merged bottom-up. Tokens next to a split are incorrect, so each merge re-encodes a
window around the split, doubling the window until its tokens match those of both halves.

Token ids are binary values of little-endian unsigned 32-bit integers, the format trainers read.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import md5
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from taskfolio.llm.batches import RaggedArray, map_slices, prepare_session, iter_slices
from taskfolio.llm.documents import select_id_and_text
from taskfolio.llm.words import encode_words

TOKEN_ID = np.dtype("<u4")
LEAF_CHARACTERS = 32_768

INITIAL_WINDOW = 128
"""Initial number of characters to re-encode on each side of a split."""

MIN_MATCHING_TOKENS = 16
"""Tokens that must match between the window and each half, beyond those changed by the split."""

_PROBE_TEXT = "It's one\n  two,\tÉ3 e.g. end  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer serialized in the ``tokenizers`` JSON format for distribution to tasks.

    Encoding does not truncate, pad or add special tokens.
    """

    definition: str

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
        vocabulary = cls(path.read_text(encoding="utf-8"))
        added_tokens = _load_tokenizer(vocabulary).get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        if vocabulary.encode_all(
            pa.array([probe])
        ).values.tolist() != vocabulary.encode(probe):
            raise ValueError(
                f"The tokens of {path} do not end at white space and stops."
            )
        return vocabulary

    def encode(self, text: str) -> list[int]:
        return _load_tokenizer(self).encode(text, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids, running BPE merges only once per distinct word."""
        return encode_words(texts, self, TOKEN_ID, cut_stops=True)

    def decode_all(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text, including special tokens."""
        tokenizer = _load_tokenizer(self)
        if tokenizer.decoder is None:
            tokens = pa.LargeListArray.from_arrays(
                ids.offsets, _build_token_lookup(self).take(ids.values)
            )
            return pc.binary_join(tokens, " ")
        sequences = [ids.row(index).tolist() for index in range(len(ids.lengths))]
        return pa.array(
            tokenizer.decode_batch(sequences, skip_special_tokens=False), pa.string()
        )

    def __call__(self, pieces: list[str]) -> Iterator[bytes]:
        tokenizer = _load_tokenizer(self)
        preserves_bytes = isinstance(tokenizer.pre_tokenizer, ByteLevel)
        preserves_bytes &= tokenizer.normalizer is None
        for batch in batched(pieces, 512):
            ids_by_piece = self._encode_together(batch) if preserves_bytes else {}
            remaining = [piece for piece in batch if piece not in ids_by_piece]
            encodings = tokenizer.encode_batch_fast(remaining, add_special_tokens=False)
            ids_by_piece.update(
                zip(
                    remaining,
                    [array("I", encoding.ids).tobytes() for encoding in encodings],
                )
            )
            yield from map(ids_by_piece.get, batch)

    def _encode_together(self, pieces: Sequence[str]) -> dict[str, bytes]:
        """Return ids for the pieces that can be encoded as one string, which is twice as fast.

        Piece boundaries are recovered from the lengths of the byte-level tokens.
        """
        words = [
            piece for piece in pieces if piece[0] in " \n" and not piece[-1].isspace()
        ]
        (encoding,) = _load_tokenizer(self).encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID)
        token_ends = np.append(
            0, np.cumsum(pc.utf8_length(_build_token_lookup(self).take(ids)))
        )
        word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
        offsets = np.searchsorted(token_ends, word_ends)
        if token_ends[-1] != word_ends[-1] or (token_ends[offsets] != word_ends).any():
            return {}
        return dict(
            zip(
                words,
                RaggedArray(ids, offsets).to_binary().to_numpy(zero_copy_only=False),
            )
        )


@lru_cache(maxsize=2)
def _load_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _build_token_lookup(vocabulary: Vocabulary) -> pa.Array:
    tokenizer = _load_tokenizer(vocabulary)
    ids = range(max(tokenizer.get_vocab().values()) + 1)
    return pa.array(map(tokenizer.id_to_token, ids), pa.string())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_characters: int = LEAF_CHARACTERS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents into ``(doc_id, ids)``, exactly as if each text were encoded unsplit.

    Only texts longer than ``leaf_characters`` are split and shuffled. With ``round_trip``, the same
    workers also decode the ids into a ``decoded`` column. Returns one row per input row, including
    duplicate rows and rows with a null ``doc_id``. Null or empty text produces no tokens.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    tree = TextSplitTree(vocabulary, leaf_characters)
    output_schema = "doc_id long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    leaf_schema = "doc_id long, digest string, start long, text string"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids = vocabulary.encode_all(batch["text"][row_slice])
                yield batch[row_slice].append_column("ids", ids.to_binary())

    def build_output(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        rows = rows.select(["doc_id", "ids"])
        if not round_trip:
            return rows
        decoded = vocabulary.decode_all(RaggedArray.of_binary(rows["ids"], TOKEN_ID))
        return rows.append_column("decoded", decoded)

    docs = select_id_and_text(docs)
    is_long = F.length("text") > leaf_characters
    encoded_short_docs = docs.where(~is_long).mapInArrow(
        lambda batches: map(build_output, encode_batches(batches)), output_schema
    )
    leaves = (
        docs.where(is_long)
        .withColumn("digest", md5("text"))
        .mapInArrow(tree.split, leaf_schema)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves = leaves.repartition(num_partitions, "doc_id", "start")
    leaves_by_doc = leaves.mapInArrow(
        encode_batches, f"{leaf_schema}, ids binary"
    ).groupBy("doc_id", "digest")
    return encoded_short_docs.union(
        leaves_by_doc.applyInArrow(
            lambda rows: build_output(tree.join(rows)), output_schema
        )
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to text. Null or empty ids decode to an empty string."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return vocabulary.decode_all(RaggedArray.of_binary(batch, TOKEN_ID))

    return map_slices(decode_batch, ids, "string")


@dataclass(frozen=True)
class TextSplitTree:
    """A deterministic binary split tree that can be rebuilt from the text alone."""

    vocabulary: Vocabulary
    leaf_characters: int

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each text into one row per leaf."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                row_indices, starts, texts = zip(
                    *[
                        (row_index, start, text[start:end])
                        for row_index, text in enumerate(
                            batch["text"][row_slice].to_pylist()
                        )
                        for start, end in self._leaves(text, 0, len(text))
                    ]
                )
                leaves = (
                    batch[row_slice]
                    .select(["doc_id", "digest"])
                    .take(pa.array(row_indices))
                )
                yield leaves.append_column("start", pa.array(starts)).append_column(
                    "text", pa.array(texts)
                )

    def join(self, leaves: pa.Table) -> pa.Table:
        """Merge the token ids of a text's leaves, returning one row per copy in the input."""
        leaves_by_start = {
            leaf["start"]: leaf for leaf in leaves.sort_by("start").to_pylist()
        }
        text = "".join(leaf["text"] for leaf in leaves_by_start.values())

        def merge_subtree(start: int, end: int) -> np.ndarray:
            mid = self._cut(text, start, end)
            if mid is None:
                return np.frombuffer(leaves_by_start[start]["ids"], TOKEN_ID)
            halves = (
                text[start:mid],
                text[mid:end],
                merge_subtree(start, mid),
                merge_subtree(mid, end),
            )
            return self._concatenate(*halves)

        merged = pa.table(
            {
                "doc_id": leaves["doc_id"][:1],
                "ids": [merge_subtree(0, len(text)).tobytes()],
            }
        )
        return merged.take([0] * (leaves.num_rows // len(leaves_by_start)))

    def _cut(self, text: str, start: int, end: int) -> int | None:
        """Return the split position, or ``None`` for a leaf.

        The midpoint is moved past combining characters because normalisation may reorder them.
        """
        if end - start <= self.leaf_characters:
            return None
        positions = range((start + end) // 2, end)
        return next(
            (pos for pos in positions if not unicodedata.combining(text[pos])), None
        )

    def _leaves(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        mid = self._cut(text, start, end)
        if mid is None:
            return [(start, end)]
        return self._leaves(text, start, mid) + self._leaves(text, mid, end)

    def _concatenate(
        self, left: str, right: str, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the token ids of ``left + right``. At worst, both halves are fully re-encoded."""
        context_chars = INITIAL_WINDOW
        while True:
            tail_ids, head_ids, window_ids = (
                np.array(self.vocabulary.encode(text), TOKEN_ID)
                for text in (
                    left[-context_chars:],
                    right[:context_chars],
                    left[-context_chars:] + right[:context_chars],
                )
            )
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = _common_prefix_length(
                head_ids[::-1], window_ids[prefix_len:][::-1]
            )
            num_stale_left = len(tail_ids) - prefix_len
            num_stale_right = len(head_ids) - suffix_len
            left_matches = (
                _common_prefix_length(tail_ids[::-1], left_ids[::-1])
                >= num_stale_left + MIN_MATCHING_TOKENS
            )
            right_matches = (
                _common_prefix_length(head_ids, right_ids)
                >= num_stale_right + MIN_MATCHING_TOKENS
            )
            if (left_matches or context_chars >= len(left)) and (
                right_matches or context_chars >= len(right)
            ):
                before = left_ids[: len(left_ids) - num_stale_left]
                after = right_ids[num_stale_right:]
                return np.concatenate(
                    [
                        before,
                        window_ids[prefix_len : len(window_ids) - suffix_len],
                        after,
                    ]
                )
            context_chars *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return mismatches[0] if len(mismatches) else length
