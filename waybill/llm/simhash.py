"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. Two fingerprints within Hamming distance ``d`` have a
segment that differs in at most ``d // 3`` bits, so they share one of that segment's Golay keys.
Candidate pairs are generated by joining on these keys and verified by their full Hamming distance.

Buckets are never truncated. To handle skew, identical fingerprints are deduplicated first.
Oversized buckets are then subdivided by applying the pigeonhole principle to the bits outside their
segment, and any that remain oversized are compared in tiles. Each task emits only the spanning
edges of the components it finds, never all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from waybill.llm import golay
from waybill.llm.cluster import workspace
from waybill.llm.documents import (
    KEY,
    broadcast_if_small,
    doc_key,
    doc_text,
    id_from_key,
    to_keyed_rows,
)
from waybill.llm.texts import (
    WordSpans,
    is_space,
    lengths_to_offsets,
    run_indices,
    make_text_udf,
)
from waybill.operators.components import connected_components, merge_roots
from waybill.operators.keys import join_aggregate
from waybill.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 512

_HASH_SEED = 42
_SEGMENT_BOUNDS = (0, 22, 43, 64)
_BITS_OUTSIDE_SEGMENT = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and the words in a shingle are joined with spaces. A text with
    fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint 0.
    """
    words = WordSpans.split(pc.ascii_lower(texts))
    lengths = words.ends - words.starts
    normalized = np.insert(
        words.data[~is_space(words.data)], np.cumsum(lengths), 0x20
    ).tobytes()
    word_starts = lengths_to_offsets(lengths + 1)

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = run_indices(words.offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(words.counts, shingle_words), n_shingles
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    shingles = [normalized[start:end] for start, end in spans]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint from :func:`simhashes` as a ``bigint`` column."""
    return make_text_udf(
        lambda texts: pa.array(simhashes(texts, shingle_words)), "bigint"
    )(text)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a single column of distinct values. ``bucket_rows`` affects only
    performance.
    """
    radius = max_distance // (len(_SEGMENT_BOUNDS) - 1)
    if not 0 <= radius <= golay.MAX_RADIUS:
        raise ValueError("max_distance must be from 0 to 8")
    bucketed = _golay_buckets(fingerprints.toDF("fingerprint"), radius)
    candidates, oversized = _split_by_bucket_size(bucketed, bucket_rows)
    if oversized is not None:
        subdivided, oversized = _split_by_bucket_size(
            _subdivide_buckets(oversized, max_distance), bucket_rows
        )
        candidates = candidates.union(subdivided)
    if oversized is not None:
        candidates = candidates.union(_tile_buckets(oversized, bucket_rows))
    return _verify_candidates(candidates, max_distance)


def _golay_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for low, high in pairwise(_SEGMENT_BOUNDS):
                row_indices, keys = golay.fuzzy_keys(
                    values >> low & (2 ** (high - low) - 1), radius
                )
                bucket = high << golay.KEY_BITS | keys
                yield pa.record_batch(
                    {"bucket": bucket, "fingerprint": values[row_indices]}
                )

    return fingerprints.mapInArrow(assign_buckets, "bucket bigint, fingerprint bigint")


def _split_by_bucket_size(
    bucketed: DataFrame, bucket_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small buckets, and those of oversized buckets with ``size`` (or None)."""
    bucketed = materialize(bucketed)
    sizes = bucketed.groupBy("bucket").agg(count("*").alias("size"))
    oversized = materialize(sizes.filter(col("size") > bucket_rows))
    if not (n_oversized := oversized.count()):
        return bucketed, None
    oversized = broadcast_if_small(oversized, n_oversized)
    return bucketed.join(oversized, "bucket", "left_anti"), bucketed.join(
        oversized, "bucket"
    )


def _subdivide_buckets(bucketed: DataFrame, max_distance: int) -> DataFrame:
    """Subdivide buckets by splitting the bits outside the segment into ``max_distance + 1`` bands.

    By the pigeonhole principle, every matching pair is identical in at least one band.
    """
    segment_end = f"int(shiftright(bucket, {golay.KEY_BITS}))"
    rotated = expr(
        f"shiftrightunsigned(fingerprint, {segment_end}) | shiftleft(fingerprint, -{segment_end})"
    )
    width = _BITS_OUTSIDE_SEGMENT // (max_distance + 1)
    sub_buckets = (
        xxhash64(
            "bucket", lit(band), rotated.bitwiseAND((2**width - 1) << (width * band))
        )
        for band in range(max_distance + 1)
    )
    return bucketed.select(explode(array(*sub_buckets)).alias("bucket"), "fingerprint")


def _tile_buckets(bucketed: DataFrame, bucket_rows: int) -> DataFrame:
    """Salt each bucket into groups of about ``bucket_rows``, with one tile per pair of groups."""
    n_salts = ceil(col("size") / bucket_rows)
    salted = bucketed.select(
        "*",
        pmod(xxhash64("fingerprint"), n_salts).alias("own"),
        explode(sequence(lit(0), n_salts - 1)).alias("other"),
    )
    tile_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return salted.filter("own != other").select(tile_key.alias("bucket"), "fingerprint")


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            yield _spanning_edges(*complete, max_distance)
        yield _spanning_edges(*pending, max_distance)

    partitioned = candidates.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(verify_partition, "a bigint, b bigint")


def _spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints within each bucket and return an edge from each to its component root.

    The input must be sorted by bucket.
    """
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    rows_after = np.searchsorted(buckets, buckets, "right") - roots - 1
    left = np.flatnonzero(rows_after)
    for offset in range(1, rows_after.max(initial=0) + 1):
        left = left[rows_after[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = merge_roots(roots, matches, matches + offset)
    non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's ``KEY`` and ``fingerprint``, with its group's minimum key as ``first``."""
    fingerprinted = materialize(
        docs.select(
            *doc_key(), fingerprint(doc_text(), shingle_words).alias("fingerprint")
        )
    )
    edges = build_similarity_edges(
        fingerprinted.select("fingerprint").distinct(), max_distance, bucket_rows
    )
    # Materialize the edges: two Python steps in one task would double each executor's workers.
    labels = connected_components(materialize(edges))
    labels = materialize(labels.withColumnRenamed("node", "fingerprint"))
    labeled = materialize(
        fingerprinted.join(
            broadcast_if_small(labels), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    min_keys = labeled.groupBy("component").agg(F.min(struct(*KEY)).alias("first"))
    return join_aggregate(labeled, min_keys, "component")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Rows match when their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the row's connected component of matches.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Texts are
    never truncated. Matching uses only fingerprints, not ids. ``component_id`` is null only if
    every id in the component is null.
    """
    with workspace(docs.sparkSession) as persist:
        return persist(
            _assign_duplicate_groups(
                docs, shingle_words, max_distance, bucket_rows
            ).select(
                id_from_key(col("key_id")).alias("doc_id"),
                "fingerprint",
                id_from_key(col("first.key_id")).alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    with workspace(docs.sparkSession) as persist:
        grouped = _assign_duplicate_groups(
            docs, shingle_words, max_distance, bucket_rows
        )
        by_key = grouped.groupBy(*KEY, (struct(*KEY) == col("first")).alias("is_first"))
        duplicate_keys = persist(by_key.count().filter("count > 1 OR NOT is_first"))
    keyed_rows = to_keyed_rows(docs)
    tied_keys = duplicate_keys.filter("is_first")
    deduplicated = keyed_rows.join(broadcast_if_small(duplicate_keys), KEY, "left_anti")
    if n_tied_keys := tied_keys.count():
        tied_rows = keyed_rows.join(
            broadcast_if_small(tied_keys, n_tied_keys), KEY, "left_semi"
        )
        canonical_row = min_by("row", col("row").cast("string"))
        deduplicated = deduplicated.union(tied_rows.groupBy(*KEY).agg(canonical_row))
    return deduplicated.select("row.*")
