"""TF-IDF weighted word shingles, with exact document frequencies over the whole corpus.

A corpus has as many shingles as words, so they are hash-bucketed and shuffled as packed arrays.
The first pass computes document frequencies with map-side aggregation. The second joins each
document's shingles to those frequencies, salting skewed buckets across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
)

from taskfolio.llm.batches import (
    RaggedArray,
    pack_by_partition,
    prepare_session,
    find_run_starts,
    splitmix64,
    iter_slices,
    unpack_columns,
)
from taskfolio.llm.documents import select_id_and_text
from taskfolio.llm.words import hash_lowercase_words
from taskfolio.sources.scratch import materialize

SHINGLE_WORDS = 5
SHINGLES_PER_BUCKET = 1_000_000
"""Approximate number of shingles that one task holds in memory."""

MAX_LISTED_BUCKETS = 1 << 20
"""Maximum number of hot buckets with their own salt count. All others share a default count."""

_BYTES_PER_WORD = 5

# Sentinel shuffled with a document's shingles. Its count is the document's total shingle count.
_TOTAL_KEY = np.uint64(0)


def compute_weighted_shingles(
    docs: DataFrame,
    min_shared: float,
    shingle_size: int = SHINGLE_WORDS,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return ``(doc_id, shingles, weights)`` with packed 64-bit hashes and 32-bit float weights.

    A shingle is ``shingle_size`` lowercased words, or all words of a shorter text. Its weight is
    its count times ``1 + log(N / df) / log(N)``. This IDF lies between 1 and 2 at any corpus size;
    a steeper one would split large near-duplicate clusters, which inflate their own shingles' df.

    Shingles unique to a document are merged into one entry, which preserves all similarities. A
    document is dropped if shared shingles make up less than ``min_shared`` of its weight.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    estimated_shingles = num_docs + (total_bytes or 0) / _BYTES_PER_WORD
    num_buckets = max(
        ceil(estimated_shingles / bucket_shingles),
        spark.sparkContext.defaultParallelism,
    )
    corpus = _CorpusContext(num_docs, num_buckets, shingle_size, min_shared)

    count_schema = "address int, shingle binary, frequency binary"
    partial_counts = _group_by_partition(docs.mapInArrow(corpus.tallies, count_schema))
    shared = partial_counts.applyInArrow(
        _find_shared_shingles, f"{count_schema}, postings long"
    )
    shared = materialize(
        shared.withColumn("salts", F.ceil(col("postings") / bucket_shingles))
    )
    salting = SaltingPlan.of(shared, num_buckets)

    posting_schema = "address int, doc_id binary, shingle binary, count binary"
    postings = docs.mapInArrow(
        lambda batches: corpus.postings(batches, salting), posting_schema
    )
    cogrouped = _group_by_partition(postings).cogroup(
        _group_by_partition(salting.copies(shared))
    )
    joined = cogrouped.applyInArrow(
        lambda a, b: corpus.look_up(a, b), f"{posting_schema}, frequency binary"
    )
    # Materialize first so that the much larger shuffle of all postings can be released.
    return _group_by_partition(materialize(joined)).applyInArrow(
        lambda table: corpus.weigh(table),
        "doc_id long, shingles binary, weights binary",
    )


@dataclass(frozen=True)
class SaltingPlan:
    """The range of salted partition keys for each bucket. Adjacent keys go to different tasks.

    ``firsts`` and ``lengths`` define the ranges of the ``hot`` buckets. Every other bucket gets
    ``usual`` keys, the largest salt count that any of them requires.
    """

    usual: int
    hot: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, bucket_df: DataFrame, num_buckets: int, max_hot: int = MAX_LISTED_BUCKETS
    ) -> SaltingPlan:
        """Build a plan that gives each bucket (``address``) at least ``salts`` partition keys."""
        skewed = bucket_df.where("salts > 1").select("address", "salts")
        largest = skewed.orderBy(desc("salts"), "address").limit(max_hot + 1).toArrow()
        bucket_ids, salts = (
            column.to_numpy().astype(np.int64) for column in largest.columns
        )
        default_salts = int(salts[max_hot:].max(initial=1))
        hot_ids = bucket_ids[salts > default_salts]
        lengths = salts[salts > default_salts]
        return cls(
            default_salts,
            hot_ids,
            num_buckets * default_salts + np.cumsum(lengths) - lengths,
            lengths,
        )

    def addresses(self, bucket_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Select a salted partition key from each bucket's range using the corresponding hash."""
        bucket_ids = bucket_ids.astype(np.int64)
        indices = pc.index_in(bucket_ids, pa.array(self.hot)).fill_null(-1).to_numpy()
        starts = np.where(
            indices < 0, bucket_ids * self.usual, np.append(self.firsts, 0)[indices]
        )
        lengths = np.append(self.lengths, self.usual).astype(np.uint64)[indices]
        return starts + (hashes % lengths).view(np.int64)

    def copies(self, bucket_df: DataFrame) -> DataFrame:
        """Replicate each row once per salted partition key in its bucket's range."""
        hot_ranges = bucket_df.sparkSession.createDataFrame(
            pa.table(
                {"address": self.hot, "first": self.firsts, "length": self.lengths}
            )
        )
        first_key = coalesce("first", col("address") * self.usual)
        last_key = first_key + coalesce("length", lit(self.usual)) - 1
        salted_key = explode(sequence(first_key.cast("int"), last_key.cast("int")))
        joined = bucket_df.join(broadcast(hot_ranges), "address", "left")
        return joined.withColumn("address", salted_key).select(bucket_df.columns)


def _group_by_partition(df: DataFrame) -> GroupedData:
    """Group by ``address``, assigning groups to partitions round-robin to avoid hash skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "address").groupBy("address")


def _find_shared_shingles(tallies: pa.Table) -> pa.Table:
    """Return a bucket's sorted shingles with document frequency above 1, and those frequencies."""
    shingles, partial_counts = unpack_columns(tallies, shingle="u8", frequency="u4")
    shingles, inverse = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(inverse, partial_counts)
    return pa.table(
        {
            "address": tallies["address"][:1],
            "shingle": [shingles[doc_freqs > 1].tobytes()],
            "frequency": [doc_freqs[doc_freqs > 1].astype(np.float32).tobytes()],
            "postings": [int(doc_freqs.sum())],
        }
    )


@dataclass(frozen=True)
class _CorpusContext:
    """Corpus-level parameters and the executor-side steps that use them."""

    documents: int
    buckets: int
    width: int
    min_shared: float

    def tallies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial document frequencies for each slice, keyed by shingle bucket."""
        for _, _, shingles, _ in self._counted(batches):
            shingles, doc_freqs = np.unique(shingles, return_counts=True)
            bucket_ids = shingles % self.buckets
            yield pack_by_partition(
                bucket_ids, shingle=shingles, frequency=doc_freqs.astype("u4")
            )

    def postings(
        self, batches: Iterator[pa.RecordBatch], salting: SaltingPlan
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-document shingle counts, keyed by salted shingle bucket."""
        for doc_ids, doc_indices, shingles, counts in self._counted(batches):
            bucket_ids = np.append(shingles, splitmix64(doc_ids)) % self.buckets
            counts = np.append(counts, np.bincount(doc_indices, counts)).astype("u4")
            shingles = np.append(shingles, np.full(len(doc_ids), _TOTAL_KEY))
            doc_ids = np.append(doc_ids[doc_indices], doc_ids)
            salted_keys = salting.addresses(bucket_ids, splitmix64(~doc_ids))
            yield pack_by_partition(
                salted_keys, doc_id=doc_ids, shingle=shingles, count=counts
            )

    def look_up(self, postings: pa.Table, shared: pa.Table) -> pa.Table:
        """Join postings to the shared shingles' document frequencies and rekey by document."""
        doc_ids, shingles, counts = unpack_columns(
            postings, doc_id="i8", shingle="u8", count="u4"
        )
        lookup_keys, doc_freqs = unpack_columns(shared, shingle="u8", frequency="f4")
        lookup_keys = np.insert(lookup_keys, 0, _TOTAL_KEY)
        doc_freqs = np.insert(doc_freqs, 0, 1)
        lookup_indices = np.searchsorted(lookup_keys, shingles, side="right") - 1
        matched = np.flatnonzero(lookup_keys[lookup_indices] == shingles)
        joined = pack_by_partition(
            splitmix64(doc_ids[matched]) % self.buckets,
            doc_id=doc_ids[matched],
            shingle=shingles[matched],
            count=counts[matched],
            frequency=doc_freqs[lookup_indices[matched]],
        )
        return pa.Table.from_batches([joined])

    def weigh(self, postings: pa.Table) -> pa.Table:
        """Return a row of TF-IDF weights for each document in a block that meets ``min_shared``."""
        columns = unpack_columns(
            postings, doc_id="i8", shingle="u8", count="u4", frequency="f4"
        )
        order = np.lexsort((columns[1], columns[0]))
        doc_ids, shingles, counts, doc_freqs = (column[order] for column in columns)
        run_starts = find_run_starts(doc_ids, shingles)
        counts = np.maximum.reduceat(counts, run_starts).astype(np.float64)
        doc_ids, shingles, doc_freqs = (
            c[run_starts] for c in (doc_ids, shingles, doc_freqs)
        )

        # Each document's total sorts first and is reused as the entry for its unshared shingles.
        doc_starts = find_run_starts(doc_ids)
        by_doc = RaggedArray(shingles, np.append(doc_starts, len(shingles)))
        counts[doc_starts] = np.maximum(2 * counts[doc_starts] - by_doc.sums(counts), 0)
        shingles[doc_starts] = np.where(
            counts[doc_starts] > 0, splitmix64(doc_ids[doc_starts]), _TOTAL_KEY
        )
        weights = counts * (
            2 - np.log(doc_freqs, dtype=np.float64) / log(max(self.documents, 2))
        )
        doc_mask = weights[doc_starts] <= (1 - self.min_shared + 1e-6) * by_doc.sums(
            weights
        )

        shingle_mask = np.repeat(doc_mask, by_doc.lengths) & (weights > 0)
        lengths = by_doc.sums(shingle_mask)[doc_mask]
        return pa.table(
            {
                "doc_id": doc_ids[doc_starts[doc_mask]],
                "shingles": RaggedArray.of_lengths(
                    shingles[shingle_mask], lengths
                ).to_binary(),
                "weights": RaggedArray.of_lengths(
                    weights[shingle_mask].astype(np.float32), lengths
                ).to_binary(),
            }
        )

    def _counted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each slice's ids, plus the document index, hash and count of each posting."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ngrams = hash_lowercase_words(batch["text"][row_slice]).grams(
                    self.width
                )
                doc_indices = ngrams.owners
                pair_keys = ngrams.values + doc_indices.view(np.uint64)
                order = np.argsort(pair_keys)
                run_starts = find_run_starts(pair_keys[order])
                counts = np.zeros(len(pair_keys), np.uint32)
                counts[order[run_starts]] = np.diff(run_starts, append=len(pair_keys))
                distinct = np.flatnonzero(counts)
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                yield doc_ids, doc_indices[distinct], ngrams.values[distinct], counts[
                    distinct
                ]
