"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full sequences are final. Underfull sequences move up a tree of groups, where
each is treated as a single item and repacked with those from sibling groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taskfolio.llm.batches import (
    RaggedArray,
    prepare_session,
    concat_ranges,
    iter_slices,
)
from taskfolio.llm.bpe import Vocabulary
from taskfolio.llm.documents import select_id_and_text
from taskfolio.operators.frames import union_all
from taskfolio.sources.scratch import materialize, materialize_measured

SEQUENCE_TOKENS = 2_048
PIECES_PER_GROUP = 20_000
FAN_IN = 16
MIN_FILL_RATIO = 0.99

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, group long, underfull boolean"


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split. The first piece holds the remainder, so all later pieces are full. A null or empty text
    yields only ``end_id``. Rows are processed independently, including duplicates and null ids.
    """
    prepare_session(docs.sparkSession)

    def build_pieces(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids = vocabulary.encode_all(texts)
        token_counts = token_ids.lengths + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = concat_ranges(0 * piece_counts, piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        pieces = RaggedArray.of_lengths(
            np.insert(token_ids.values, token_ids.offsets[1:], end_id), lengths
        )
        columns = (
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
        )
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.record_batch([*columns, pieces.to_binary()], names)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield build_pieces(batch["doc_id"][row_slice], batch["text"][row_slice])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Every row, including duplicates, is assigned exactly once, with no gaps between pieces. Only
    ``length`` is read, and a value that is null or outside 1 to ``capacity`` raises an error. Any
    existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Each
    task holds at most about ``group_pieces`` lengths.
    """
    prepare_session(pieces.sparkSession)
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(f"A length is not from 1 to {capacity}.")
    length = when(is_valid_length, col("length")).otherwise(length_error)
    # Materialize the generated ids before using them so that a task retry cannot change them.
    indexed = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"),
        length.cast("long").alias("length"),
        struct("*").alias("row"),
    )
    indexed, metrics = materialize_measured(indexed, pieces=count("*"))
    num_groups = max(1, ceil(metrics["pieces"] / group_pieces))
    pending = indexed.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    pending = pending.withColumn("group", pmod(xxhash64("item"), num_groups))

    finalized = []
    while num_groups > 1:
        packed = materialize(
            _PackingLevel(capacity, group_pieces // FAN_IN).pack(pending)
        )
        finalized.append(packed.where("NOT underfull"))
        pending = packed.where("underfull").withColumn(
            "group", expr(f"group div {FAN_IN}")
        )
        num_groups = ceil(num_groups / FAN_IN)
    placements = union_all([*finalized, _PackingLevel(capacity, 0).pack(pending)])
    assigned = indexed.join(placements.select("item", "sequence_id", "offset"), "item")
    return assigned.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``(sequence_id, ids, doc_ids, offsets)``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin.

    Items are packed in descending size order, each into the fullest bin with enough free space.
    """
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sorted_free_space: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(sorted_free_space, size)
        bin_id, free_space = item, capacity
        if index < len(sorted_free_space):
            free_space = sorted_free_space[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_space[index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(sorted_free_space, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets


@dataclass(frozen=True)
class _PackingLevel:
    """One level of the packing tree, which treats each group's sequences as the items to pack.

    A group promotes its least-filled sequences to the next level, up to ``pieces_handed_on``
    pieces. This bounds the size of parent groups even when no sequences can be merged. The
    remaining sequences are final.
    """

    capacity: int
    pieces_handed_on: int

    def pack(self, placements: DataFrame) -> DataFrame:
        return placements.groupBy("group").applyInArrow(
            lambda table: self._pack_group(table), _PLACEMENT_SCHEMA
        )

    def _pack_group(self, placements: pa.Table) -> pa.Table:
        lengths = placements["length"].to_numpy()
        sequence_ids, item_indices = np.unique(
            placements["sequence_id"].to_numpy(), return_inverse=True
        )
        bins, offsets = best_fit_decreasing(
            np.bincount(item_indices, lengths).astype(np.int64), self.capacity
        )
        piece_bins = bins[item_indices]
        token_counts = np.bincount(piece_bins, lengths)
        piece_counts = np.bincount(piece_bins)
        bins_by_fill = np.argsort(token_counts, kind="stable")
        underfull = token_counts < MIN_FILL_RATIO * self.capacity
        underfull[
            bins_by_fill[np.cumsum(piece_counts[bins_by_fill]) > self.pieces_handed_on]
        ] = False
        return pa.table(
            {
                "item": placements["item"],
                "length": lengths,
                "sequence_id": sequence_ids[piece_bins],
                "offset": offsets[item_indices] + placements["offset"].to_numpy(),
                "group": placements["group"],
                "underfull": underfull[piece_bins],
            }
        )
