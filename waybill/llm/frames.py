"""Find the source of a passage whose phrases each first occur separately in other places.

A frame is a document span of about a passage's length, bounded by two phrases (its endpoints).
Frames are filtered before any join: enough of their words must occur in earlier documents. Texts
that share only a boilerplate line, or a header and footer around unique content, therefore produce
no candidate pairs. Each phrase starts dozens of potential source frames, so these are pruned
map-side to those whose endpoints may match a target frame.

Both searches take ``seen_phrases``, the untrimmed phrases that occur in earlier documents, and all
``phrases``. They pair frames with sources, and :func:`anchors` converts the pairs into anchors for
chaining and alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    forall,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from waybill.llm.chaining import PassageRules
from waybill.llm.cluster import broadcast_model
from waybill.llm.documents import KEY, broadcast_if_small
from waybill.llm.passes import KeyPartition, PassPlanner, estimate_shuffle_bytes
from waybill.llm.texts import lengths_to_offsets, run_indices, mix64
from waybill.operators.keys import join_aggregate
from waybill.sources.scratch import materialize

_END_SEED_COLUMNS = ["first_seed", "last_seed"]
_FRAME_COLUMNS = [
    *KEY,
    "position",
    "gap",
    *_END_SEED_COLUMNS,
    "first_words",
    "last_words",
]
_PHRASE_COLUMNS = ["position", "words", "seed", "uses"]

# Number of starting phrases that a task expands into frames at a time.
_PHRASE_BATCH_SIZE = 512

# Bloom filter sizing: frames per 64-bit cell, capped at 16 MB. An overloaded filter has more false
# positives, which the join removes, but never false negatives.
_FRAMES_PER_CELL = 4
_MAX_BLOOM_CELLS = 2**21


def place() -> Column:
    """Return the location of a phrase or frame as a struct that sorts earliest first."""
    return struct(*KEY, "position")


def _merge_consecutive_repeats(
    phrases: pa.ListArray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge consecutive overlapping phrases with the same seed; return row indices and phrases."""
    rows = np.repeat(np.arange(len(phrases)), phrases.value_lengths())
    positions, words, seeds, uses = (
        field.to_numpy() for field in phrases.flatten().flatten()
    )
    ends = positions + words
    is_repeat = (
        (rows[1:] == rows[:-1])
        & (seeds[1:] == seeds[:-1])
        & (positions[1:] < ends[:-1])
    )
    first = np.append(True, ~is_repeat)
    last = np.append(~is_repeat, True)
    fields = [
        positions[first],
        ends[last] - positions[first],
        seeds[first],
        uses[first],
    ]
    return rows[first], pa.StructArray.from_arrays(fields, _PHRASE_COLUMNS)


def _bloom_cells_and_masks(
    first_seeds: np.ndarray, last_seeds: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask (up to four bits set) of each seed pair."""
    hashes = mix64(first_seeds.view(np.uint64) * 3 + last_seeds.view(np.uint64))
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in range(0, 24, 6)]
    )
    return ((hashes >> 32) * n_cells >> 32).astype(np.int32), masks.view(np.int64)


def _build_bloom_filter(frames: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the endpoint seeds of materialized frames."""
    n_cells = min(frames.count() // _FRAMES_PER_CELL + 1, _MAX_BLOOM_CELLS)

    def hash_endpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells_and_masks = _bloom_cells_and_masks(
                *(batch[name].to_numpy() for name in _END_SEED_COLUMNS), n_cells
            )
            yield pa.record_batch(list(cells_and_masks), ["cell", "bits"])

    frame_masks = frames.select(*_END_SEED_COLUMNS).mapInArrow(
        hash_endpoints, "cell int, bits bigint"
    )
    cell_masks = frame_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return broadcast_model(frames.sparkSession, cells)


def _build_frames(
    phrases: DataFrame,
    min_words: int,
    max_distance: int,
    cover: float = 0,
    with_parts: bool = False,
    wanted: Broadcast | None = None,
) -> DataFrame:
    """Build frames of at least ``min_words`` whose endpoints start at most ``max_distance`` apart.

    Phrases must cover at least the fraction ``cover`` of a frame's words. The ``gap`` column is
    the number of words between the endpoints.

    ``wanted`` is an optional filter from :func:`_build_bloom_filter`. Frames whose endpoints are
    not in it are dropped, apart from false positives.
    """

    def generate_frames(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, merged = _merge_consecutive_repeats(batch["phrases"])
        positions, words, seeds, _ = (field.to_numpy() for field in merged.flatten())
        starts = (rows << 32) + positions
        ends = starts + words
        covered = np.cumsum(np.minimum(words, np.diff(ends, prepend=0)))
        for chunk in np.array_split(
            np.arange(len(rows)), len(rows) // _PHRASE_BATCH_SIZE + 1
        ):
            nearest = np.maximum(
                ends.searchsorted(starts[chunk] + min_words), chunk + 1
            )
            counts = (
                starts.searchsorted(starts[chunk] + max_distance, "right") - nearest
            ).clip(0)
            first = np.repeat(chunk, counts)
            last = run_indices(nearest, counts)
            covered_in_frame = words[first] + covered[last] - covered[first]
            is_dense = covered_in_frame / (ends[last] - starts[first]) >= cover
            first, last = first[is_dense], last[is_dense]
            if wanted is not None:
                cells, masks = _bloom_cells_and_masks(
                    seeds[first], seeds[last], len(wanted.value)
                )
                might_match = wanted.value[cells] & masks == masks
                first = first[might_match]
                last = last[might_match]

            columns = [*batch.select(KEY).take(rows[first]).columns, positions[first]]
            columns += [
                starts[last] - ends[first],
                *seeds[[first, last]],
                *words[[first, last]],
            ]
            frames = pa.record_batch(columns, _FRAME_COLUMNS)
            if with_parts:
                parts = merged.take(run_indices(first, last - first + 1))
                offsets = lengths_to_offsets(last - first + 1).astype(np.int32)
                frames = frames.append_column(
                    "parts", pa.ListArray.from_arrays(offsets, parts)
                )
            yield frames

    sorted_phrases = sort_array(collect_set(struct(*_PHRASE_COLUMNS))).alias("phrases")
    by_document = phrases.groupBy(*KEY).agg(sorted_phrases).filter(size("phrases") > 1)
    ddl = [f"{name} bigint" for name in _FRAME_COLUMNS]
    ddl += [
        f"parts {by_document.schema['phrases'].dataType.simpleString()}"
    ] * with_parts
    return by_document.mapInArrow(
        lambda batches: (
            frames for batch in batches for frames in generate_frames(batch)
        ),
        ", ".join(ddl),
    )


def _find_source_frames(
    phrases: DataFrame,
    targets: DataFrame,
    rules: PassageRules,
    planner: PassPlanner,
    with_parts: bool = False,
) -> DataFrame:
    """Build frames from all occurrences of the targets' seeds and keep the earliest per key.

    The grouping key is the endpoint seeds and ``source_gap``, plus the parts' ``seeds`` and
    ``layout`` if ``with_parts`` is set. The earliest frame is returned as ``source``. Every key
    whose endpoints match a target is included.
    """
    seed_array, group_keys = array(*_END_SEED_COLUMNS), [
        *_END_SEED_COLUMNS,
        col("gap").alias("source_gap"),
    ]
    if with_parts:
        seed_array = col("parts.seed")
        offsets = transform("parts", lambda part: part["position"] - col("position"))
        group_keys += [
            seed_array.alias("seeds"),
            xxhash64(offsets, "parts.words").alias("layout"),
        ]
    seeds = materialize(targets.select(explode(seed_array).alias("seed")).distinct())
    occurrences = phrases.join(broadcast_if_small(seeds), "seed", "left_semi")
    occurrences, bloom_filter = occurrences.withColumn(
        "uses", lit(0)
    ), _build_bloom_filter(targets)
    limits = rules.shortest_source, 2 * rules.min_words

    def find_earliest_frames(partition: KeyPartition) -> DataFrame:
        frames = _build_frames(
            partition.of(occurrences, *KEY),
            *limits,
            with_parts=with_parts,
            wanted=bloom_filter,
        )
        return frames.groupBy(*group_keys).agg(_first_source())

    sources = planner.store(estimate_shuffle_bytes(phrases), find_earliest_frames)
    return sources.groupBy(*sources.columns[:-1]).agg(F.min("source").alias("source"))


def _frame_length() -> Column:
    return col("first_words") + col("gap") + col("last_words")


def _gap_difference() -> Column:
    """Return the number of insertions or deletions needed to align source and frame endpoints."""
    return F.abs(col("source_gap") - col("gap"))


def _is_candidate_source(rules: PassageRules) -> Column:
    is_earlier = array(*(f"source.{name}" for name in KEY)) < array(*KEY)
    return is_earlier & (_gap_difference() * rules.words_per_edit <= _frame_length())


def _first_source() -> Column:
    """Aggregate to the earliest source frame, with its position set to the start of its gap."""
    return F.min(place().withField("position", expr("position + first_words"))).alias(
        "source"
    )


def anchors(pairs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return two anchors per frame-source pair: the seeds on either side of the gap."""
    source = col("source")
    width = lit(rules.seed_words).cast("bigint")
    endpoints = (
        struct(
            (col("position") + col("first_words") + offset).alias("position"),
            source.withField("position", source["position"] + source_offset).alias(
                "source"
            ),
            width.alias("words"),
        )
        for offset, source_offset in ((-width, -width), (col("gap"), col("source_gap")))
    )
    return pairs.select(*KEY, inline(array(*endpoints)))


def find_first_sources(
    seen_phrases: DataFrame,
    phrases: DataFrame,
    rules: PassageRules,
    planner: PassPlanner,
) -> DataFrame:
    """Match each frame with at least 50% coverage to the earliest source with the closest gap.

    This resolves nearly all real passages in linear time, however many documents contain them.
    """
    limits = rules.min_words, rules.min_words * 3 // 2
    targets = planner.store(
        estimate_shuffle_bytes(phrases),
        lambda partition: _build_frames(
            partition.of(seen_phrases, *KEY), *limits, cover=1 / 2
        ),
    )
    sources = _find_source_frames(phrases, targets, rules, planner)

    def select_best_sources(partition: KeyPartition) -> DataFrame:
        candidates = join_aggregate(
            partition.of(targets, *_END_SEED_COLUMNS),
            partition.of(sources, *_END_SEED_COLUMNS),
            _END_SEED_COLUMNS,
            "inner",
        )
        candidates = candidates.filter(_is_candidate_source(rules))
        best = F.min(struct(_gap_difference(), "source", "source_gap")).alias("best")
        return (
            candidates.groupBy(*_FRAME_COLUMNS)
            .agg(best)
            .select(*_FRAME_COLUMNS, "best.*")
        )

    # Frame rows are wider than phrase rows and are shuffled twice: to join, then to aggregate.
    return planner.store(4 * estimate_shuffle_bytes(targets), select_best_sources)


def _count_covered_words(predicate: Callable[[Column], Column]) -> Column:
    """Count the words covered by the frame's ``parts`` that satisfy the predicate."""

    def add_coverage(acc: Column, part: Column) -> Column:
        end = part["position"] + part["words"]
        return array(acc[0] + end - greatest(part["position"], acc[1]), end)

    return aggregate(F.filter("parts", predicate), expr("array(0L, 0L)"), add_coverage)[
        0
    ]


def _has_covered_ends() -> Column:
    """Check that every prefix and suffix of a frame has the 50% coverage that alignment needs."""

    def has_enough_coverage(part: Column) -> Column:
        offset = part["position"] - col("position")
        before = _count_covered_words(
            lambda other: other["position"] < part["position"]
        )
        after = _count_covered_words(lambda other: other["position"] > part["position"])
        return (2 * before >= offset) & (
            2 * after >= _frame_length() - offset - part["words"]
        )

    return forall("parts", has_enough_coverage)


def _select_probe_seeds(rules: PassageRules) -> Column:
    """Select the seeds of a frame's rarest parts as probes (prefix filtering).

    Enough are selected that the remaining parts alone cannot reach the required coverage.
    """

    def frequency_key(part: Column) -> Column:
        is_endpoint = (part["position"] - col("position")).isin(
            lit(0), _frame_length() - part["words"]
        )
        return array(is_endpoint.cast("bigint"), part["uses"], part["seed"])

    def is_probe(part: Column) -> Column:
        uncovered = _frame_length() - _count_covered_words(
            lambda other: frequency_key(other) >= frequency_key(part)
        )
        return uncovered * rules.words_per_edit <= _frame_length()

    return array_distinct(F.filter("parts", is_probe)["seed"])


def find_remaining_sources(
    seen_phrases: DataFrame,
    phrases: DataFrame,
    matched_frames: DataFrame,
    rules: PassageRules,
    planner: PassPlanner,
) -> DataFrame:
    """Find all candidate sources for each densely covered frame, with no cap on their number.

    A frame qualifies if it is a passage even when every word between its seeds counts as an edit.
    ``matched_frames`` holds the frames known to have at least one source.

    A valid source shares both endpoints of the frame and, by the pigeonhole principle, one of its
    probes. Sources with the same phrases at the same offsets are equivalent, so only the earliest
    is kept.
    """
    min_coverage = (rules.words_per_edit - 1) / rules.words_per_edit
    limits = (rules.min_words, rules.min_words * 3 // 2)
    bloom_filter = _build_bloom_filter(matched_frames)

    def build_dense_frames(partition: KeyPartition) -> DataFrame:
        partition_frames = partition.of(matched_frames, *KEY)
        partition_phrases = partition.of(seen_phrases, *KEY).join(
            partition_frames, KEY, "left_semi"
        )
        dense_frames = _build_frames(
            partition_phrases,
            *limits,
            min_coverage,
            with_parts=True,
            wanted=bloom_filter,
        )
        return dense_frames.join(partition_frames, _FRAME_COLUMNS, "left_semi")

    targets = planner.store(
        estimate_shuffle_bytes(phrases, matched_frames), build_dense_frames
    )
    sources = _find_source_frames(phrases, targets, rules, planner, with_parts=True)
    sources = sources.withColumn("probe", explode(array_distinct("seeds")))
    probes = targets.withColumn(
        "probe", explode(when(_has_covered_ends(), _select_probe_seeds(rules)))
    )
    return probes.join(sources, [*_END_SEED_COLUMNS, "probe"]).filter(
        _is_candidate_source(rules)
    )
