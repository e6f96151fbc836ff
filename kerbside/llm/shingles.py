"""Convert texts to sets of word shingles and compute each shingle's document frequency.

Most shingles occur only once in a corpus and cannot contribute to an overlap, so only their count is kept. To identify
them, each batch of texts shuffles its distinct shingles to shards, which are hash ranges. Each shard sums the counts,
assigns ids to the shared shingles and returns the results to each batch. A shingle therefore takes one shard entry
per batch, regardless of how many documents contain it, and entries are shuffled as packed blocks instead of rows.

Hot shingles that occur in most batches of a very large corpus would still cause skew, so they are assigned ids up
front and bypass the shards. This affects only their routing and position in the global order, never the results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    SortedHashIndex,
    to_list_array,
    lengths_to_offsets,
    gather,
    mix64,
    lengths_to_parent_indices,
    pack_integers,
    concat_ranges,
    runs,
    sorted_distinct,
    unpack_integers,
    window_hashes,
)
from kerbside.llm.runtime import select_id_and_text, map_arrow_slices, row_key
from kerbside.llm.words import TokenizedTexts
from kerbside.session import SHUFFLE_PARTITIONS_SETTING

TEXT_BYTES_PER_SHARD = 4 * 2**20
SIGNATURE_LONGS = 4
# A shingle bypasses the shards if it occurs in at least BYPASS_HOLDERS sampled documents (about 250,000 in the corpus).
BYPASS_SAMPLE = 2**-14
BYPASS_HOLDERS = 16
MAX_BYPASSING = 2**19
# Added to the sample counts of hot shingles so that they sort after all others by frequency.
BYPASS_COUNT = 2**48

# A block encodes `entries` shingles with their document references (`holders`) and counts. A reference is a document
# index within the batch or, beyond the last document, a group index. Each batch also has one metadata row that lists
# its documents and groups. Rows with a negative shard pass through the shard aggregation unchanged.
BLOCK_SCHEMA = """
    batch long, shard long, entries long, gaps binary, holders binary, counts binary,
    documents array<struct<doc_id: long, key: long, node: long, size: long>>
"""
DOCUMENTS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("doc_id", "key", "node", "size")])
)
SET_SCHEMA = """
    doc_id long, key long, node long, size long, unshared long,
    prefix array<long>, segments array<array<long>>, signature array<long>
"""


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, fragments: int
) -> DataFrame:
    """Return one row per document with the fields needed for a set similarity join at a threshold of ``percent``.

    ``node`` is the set's fingerprint, ``size`` its cardinality, and ``unshared`` the number of shingles unique to the
    document. ``segments`` holds the shared shingles, partitioned into ``fragments`` ranges of the global order, and
    ``signature`` is their parity bitmap. ``prefix`` lists the rarest of them for prefix filtering: enough that the
    prefixes of two similar sets must overlap. Prefix and segments are empty if too few shingles are shared to reach
    the threshold.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie between 1 and 100, not {percent}")
    docs = select_id_and_text(docs)
    text_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    shards = max(
        text_bytes // TEXT_BYTES_PER_SHARD,
        2 * int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    shards = max(shards, fragments)

    def assemble_batch(blocks: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(blocks, percent, shards, fragments)

    hot_shingles = _find_hot_shingles(docs.sample(BYPASS_SAMPLE, seed=0), width)
    # Sort so that a retried task produces the same batches.
    sorted_docs = docs.withColumn("key", row_key(docs)).sortWithinPartitions("key")
    shard_blocks = map_arrow_slices(
        sorted_docs,
        partial(_emit_shard_blocks, width=width, shards=shards, bypassing=hot_shingles),
        BLOCK_SCHEMA,
    )
    ranked_blocks = shard_blocks.groupBy("shard").applyInArrow(
        _rank_shared_shingles, BLOCK_SCHEMA
    )
    return ranked_blocks.groupBy("batch").applyInArrow(assemble_batch, SET_SCHEMA)


def _build_shingle_index(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: sorted distinct shingle hashes, document frequencies and concatenated posting lists.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts = words.window_starts(width)
    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_starts = words.bounds[short_docs]
    short_ends = words.bounds[short_docs + 1]
    padded = gather(
        words.hashes, short_starts[:, None] + np.arange(width), short_starts, short_ends
    ).ravel()
    hashes = [
        window_hashes(words.hashes, width)[starts],
        window_hashes(padded, width)[::width],
    ]
    distinct_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    postings = sorted_distinct(
        inverse << 32 | np.concatenate([words.owners[starts], short_docs])
    )
    return distinct_hashes, runs(postings >> 32)[1], postings & 0xFFFFFFFF


def _find_hot_shingles(sample: DataFrame, width: int) -> pa.Table:
    def count_shingles(batches):
        for docs in batches:
            hashes, doc_freqs, _ = _build_shingle_index(docs["text"], width)
            yield pa.record_batch({"hash": hashes.view(np.int64), "holders": doc_freqs})

    counts = (
        map_arrow_slices(sample, count_shingles, "hash long, holders long")
        .groupBy("hash")
        .agg(F.sum("holders").alias("holders"))
    )
    return (
        counts.filter(F.col("holders") >= BYPASS_HOLDERS)
        .orderBy(F.desc("holders"))
        .limit(MAX_BYPASSING)
        .toArrow()
    )


def _emit_shard_blocks(
    batches: Iterator[pa.RecordBatch], width: int, shards: int, bypassing: pa.Table
) -> Iterator[pa.RecordBatch]:
    hot_index = SortedHashIndex(bypassing["hash"].to_numpy().view(np.uint64))
    hot_counts = BYPASS_COUNT + bypassing["holders"].to_numpy()
    for batch_id, docs in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        hashes, counts, doc_indices = _build_shingle_index(docs["text"], width)
        is_group = counts > 1
        doc_refs = doc_indices[lengths_to_offsets(counts)[:-1]]
        doc_refs[is_group] = len(docs) + np.arange(is_group.sum())

        ranks = hot_index.find(hashes)
        cold = np.flatnonzero(ranks < 0)
        hot = np.flatnonzero(ranks >= 0)
        shard_ids, offsets = np.divmod(hashes[cold], np.uint64(2**64 // shards + 1))
        run_starts, entries = runs(shard_ids)
        shard_ids = shard_ids[run_starts].view(np.int64)
        yield _encode_blocks(
            np.full(len(shard_ids), batch_id),
            shard_ids,
            entries,
            offsets,
            doc_refs[cold],
            counts[cold],
        )

        bypass_shard = (
            -1 - mix64(np.array([batch_id], np.uint64)).view(np.int64) % shards
        )
        if len(hot):
            hot = hot[np.argsort(ranks[hot])]
            yield _encode_blocks(
                [batch_id],
                bypass_shard,
                [len(hot)],
                ranks[hot],
                doc_refs[hot],
                hot_counts[ranks[hot]],
            )

        fingerprints = np.zeros(len(docs), np.uint64)
        np.add.at(fingerprints, doc_indices, np.repeat(hashes, counts))
        fields = [
            docs["doc_id"],
            docs["key"],
            fingerprints.view(np.int64),
            np.bincount(doc_indices, minlength=len(docs)),
        ]
        members = doc_indices[np.repeat(is_group, counts)]
        yield pa.record_batch(
            {
                "batch": [batch_id],
                "shard": bypass_shard,
                "entries": [is_group.sum()],
                "gaps": [b""],
                "holders": pack_integers(members, [len(members)]),
                "counts": pack_integers(counts[is_group], [is_group.sum()]),
                "documents": to_list_array(
                    pa.StructArray.from_arrays(fields, type=DOCUMENTS_TYPE.value_type),
                    [len(docs)],
                ),
            }
        )


def _rank_shared_shingles(blocks: pa.Table) -> pa.Table:
    """Filter a shard to shared shingles, replacing hashes with ranks in the shard and counts with corpus totals."""
    batch_ids = blocks["batch"].to_numpy()
    shard_ids = blocks["shard"].to_numpy()
    if shard_ids[0] < 0:
        return blocks
    entries, hashes, doc_refs, counts = _decode_blocks(blocks)
    _, inverse = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(inverse, counts).astype(np.int64)
    ranks = np.cumsum(doc_freqs > 1)
    is_shared = doc_freqs[inverse] > 1
    shared_counts = np.bincount(
        lengths_to_parent_indices(entries)[is_shared], minlength=len(entries)
    )
    inverse = inverse[is_shared]
    nonempty = shared_counts > 0
    return pa.table(
        _encode_blocks(
            batch_ids[nonempty],
            shard_ids[nonempty],
            shared_counts[nonempty],
            ranks[inverse],
            doc_refs[is_shared],
            doc_freqs[inverse],
        )
    )


def _assemble_shingle_sets(
    rows: pa.Table, percent: int, shards: int, fragments: int
) -> pa.Table:
    """Build each document's shingle set from the ranked blocks and metadata row of one batch."""
    metadata = rows.filter(rows["documents"].is_valid())
    blocks = rows.filter(rows["documents"].is_null())
    documents = pa.Table.from_struct_array(
        metadata["documents"].combine_chunks().flatten()
    )
    num_docs = len(documents)
    sizes = documents["size"].to_numpy()
    group_sizes = unpack_integers(
        metadata["counts"].combine_chunks(), metadata["entries"].to_numpy()
    ).view(np.int64)
    members = unpack_integers(
        metadata["holders"].combine_chunks(), group_sizes.sum(keepdims=True)
    ).view(np.int64)
    group_sizes = np.append(np.ones(num_docs, np.int64), group_sizes)
    members = np.append(np.arange(num_docs), members)

    blocks = blocks.sort_by("shard")
    entries, ranks, doc_refs, doc_freqs = _decode_blocks(blocks)
    # Global order: hot shingles first, then the remaining shingles by shard.
    tokens = np.repeat((blocks["shard"].to_numpy() + 1).clip(0) << 32, entries) | ranks
    doc_indices = members[
        concat_ranges(lengths_to_offsets(group_sizes)[doc_refs], group_sizes[doc_refs])
    ]
    shared_counts = np.bincount(doc_indices, minlength=num_docs)
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    is_candidate = shared_counts >= min_overlap

    postings = np.sort(
        (doc_indices << 32 | lengths_to_parent_indices(group_sizes[doc_refs]))[
            is_candidate[doc_indices]
        ]
    )
    doc_indices = postings >> 32
    entry_indices = postings & 0xFFFFFFFF
    tokens = tokens[entry_indices]
    fragment_ids = (tokens >> 32) * fragments // (shards + 1)
    segment_sizes = np.bincount(
        doc_indices * fragments + fragment_ids, minlength=num_docs * fragments
    )
    tokens_by_freq = tokens[np.lexsort((doc_freqs[entry_indices], doc_indices))]
    prefix_sizes = np.maximum(shared_counts - min_overlap + 1, 0)
    num_bits = 64 * SIGNATURE_LONGS
    parity = (
        np.bincount(
            doc_indices * num_bits
            + mix64(tokens.view(np.uint64)).view(np.int64) % num_bits,
            minlength=num_docs * num_bits,
        )
        % 2
    )
    return pa.table(
        {
            **dict(zip(documents.column_names, documents.columns)),
            "unshared": sizes - shared_counts,
            "prefix": to_list_array(
                tokens_by_freq[
                    concat_ranges(
                        lengths_to_offsets(shared_counts * is_candidate)[:-1],
                        prefix_sizes,
                    )
                ],
                prefix_sizes,
            ),
            "segments": to_list_array(
                to_list_array(tokens, segment_sizes), np.full(num_docs, fragments)
            ),
            "signature": to_list_array(
                np.packbits(parity).view(np.int64), np.full(num_docs, SIGNATURE_LONGS)
            ),
        }
    )


def _encode_blocks(
    batches: np.ndarray,
    shards: np.ndarray,
    entries: np.ndarray,
    values: np.ndarray,
    *columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack ascending values into delta-encoded blocks, along with their document references and counts."""
    deltas = np.diff(values, prepend=values[:1])
    starts = lengths_to_offsets(entries)[:-1]
    deltas[starts] = values[starts]
    packed = {
        name: pack_integers(column, entries)
        for name, column in zip(("gaps", "holders", "counts"), (deltas, *columns))
    }
    documents = pa.nulls(len(entries), DOCUMENTS_TYPE)
    return pa.record_batch(
        {
            "batch": batches,
            "shard": shards,
            "entries": entries,
            **packed,
            "documents": documents,
        }
    )


def _decode_blocks(blocks: pa.Table) -> tuple[np.ndarray, ...]:
    """Invert ``_encode_blocks``, returning block sizes and the concatenated values, document references and counts."""
    entries = blocks["entries"].to_numpy()
    deltas, doc_refs, counts = (
        unpack_integers(blocks[name].combine_chunks(), entries).view(np.int64)
        for name in ("gaps", "holders", "counts")
    )
    prefix_sums = lengths_to_offsets(deltas)
    return (
        entries,
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(entries)[:-1]], entries),
        doc_refs,
        counts,
    )
