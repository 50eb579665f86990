"""Remove passages that are exact or near duplicates of text in an earlier document.

A seed starts at every word and is short enough that several survive the edits allowed in a passage.
Seeds shared between documents are merged into phrases (:mod:`waybill.llm.phrases`) and joined. The
matches for each document pair are chained and aligned (:mod:`waybill.llm.chaining`), and only the
words around a chain are sent to the task that aligns it.

Each occurrence of a phrase is initially matched to its first occurrence, so even a passage shared
by a third of the corpus costs one match per occurrence. This stage includes passage-length seeds,
so it finds every exact duplicate. An edited passage can still be missed if each of its phrases
first occurs in a shorter fragment. Uncovered phrases are therefore joined again, in pairs and then
in triples (:mod:`waybill.llm.frames`), with the final join covering all candidate sources.
Seeds are never skipped because of their frequency.

Text repeated within a document is searched only at its first occurrence and, if removed there, is
removed at every occurrence. A thousand repeats of a line therefore cost no more than a few.

Seeds, phrases and matches together are several times the size of the corpus, so each step processes
them in a few passes (:mod:`waybill.llm.passes`). The number of passes does not affect the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from waybill.llm import frames
from waybill.llm.chaining import (
    Anchor,
    Passage,
    PassageRules,
    align_chains,
    chain_anchors,
    merge_anchors,
)
from waybill.llm.cluster import workspace
from waybill.llm.documents import (
    KEY,
    broadcast_if_small,
    doc_id,
    doc_key,
    doc_text,
    id_from_key,
    is_broadcastable,
)
from waybill.llm.passes import (
    KeyPartition,
    PassPlanner,
    column_bytes,
    estimate_shuffle_bytes,
)
from waybill.llm.phrases import (
    CODE_DTYPE,
    code_bytes,
    encode_documents,
    find_shared_phrases,
)
from waybill.llm.texts import (
    WordSpans,
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    run_sums,
    window_hashes,
)

_SOURCE_KEY = ["source_id", "source_hash"]
_PAIR_KEY = [*KEY, *_SOURCE_KEY]
_EXCERPT_BOUNDS = ["first", "last", "source_first", "source_last"]

# The initial search samples about one long seed per this many words; the rest are matched later.
_SAMPLE_STRIDE = 16


def _bigint_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _find_first_occurrences(phrases: DataFrame) -> DataFrame:
    """Return each repeated ``seed`` with its first occurrence (``source``) and count (``uses``)."""
    aggregates = F.min(frames.place()).alias("source"), count("*").alias("uses")
    return phrases.groupBy("seed").agg(*aggregates).filter("uses > 1")


def _matches(phrases: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Join phrases to :func:`_find_first_occurrences`, keeping those seen in an earlier document."""
    is_later = array(*KEY) != array(*(f"source.{name}" for name in KEY))
    return phrases.join(first_occurrences, "seed").filter(is_later)


def _group_nearby_chains(
    anchors: list[Anchor], min_coverage: int, rules: PassageRules
) -> Iterator[tuple]:
    """Chain a document pair's anchors and group the chains that start close together.

    For each group, yields the target and source word ranges to align, the flattened anchors
    relative to those ranges, and the number of anchors in each chain.
    """
    chains_by_start = defaultdict(list)
    for chain in chain_anchors(merge_anchors(anchors), rules):
        if sum(anchor.words for anchor in chain) >= min_coverage:
            chains_by_start[
                chain[0].target // rules.reach, chain[0].source // rules.reach
            ].append(chain)
    for chains in chains_by_start.values():
        group_anchors, bounds = [anchor for chain in chains for anchor in chain], []
        for side in (0, 1):
            bounds.append(
                max(0, min(anchor[side] for anchor in group_anchors) - rules.reach)
            )
            bounds.append(
                max(anchor[side] + anchor.words for anchor in group_anchors)
                + rules.reach
            )
        relative_anchors = [
            n
            for a in group_anchors
            for n in (a.target - bounds[0], a.source - bounds[2], a.words)
        ]
        yield *bounds, relative_anchors, list(map(len, chains))


def _build_chains(
    matches: DataFrame, rules: PassageRules, min_coverage: int = 0
) -> DataFrame:
    """Run :func:`_group_nearby_chains` per document pair, requiring ``min_coverage`` words per chain."""
    source_key = (
        col("source")[name].alias(alias) for name, alias in zip(KEY, _SOURCE_KEY)
    )
    anchors = flatten(collect_set(array("position", "source.position", "words")))
    pairs = (
        matches.groupBy(*KEY, *source_key)
        .agg(anchors.alias("anchors"), F.sum("words").alias("cover"))
        .filter(col("cover") >= min_coverage)
    )

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *pair_key, flat_anchors in zip(
                *batch.select(_PAIR_KEY).to_pydict().values(), batch["anchors"]
            ):
                pair_anchors = list(
                    starmap(
                        Anchor, flat_anchors.values.to_numpy().reshape(-1, 3).tolist()
                    )
                )
                rows += [
                    (*pair_key, *group)
                    for group in _group_nearby_chains(pair_anchors, min_coverage, rules)
                ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), [*_PAIR_KEY, *_EXCERPT_BOUNDS, "anchors", "sizes"]
                )

    schema = f"{_bigint_ddl([*_PAIR_KEY, *_EXCERPT_BOUNDS])}, anchors array<bigint>, sizes array<bigint>"
    return pairs.mapInArrow(chain_partition, schema)


def _may_contain_passage(
    target: np.ndarray, source: np.ndarray, rules: PassageRules
) -> bool:
    """Check if a long target span shares enough bigrams with the source. An edit breaks at most two."""
    if len(target) < rules.min_words:
        return False
    target_bigrams, source_bigrams = (
        words[:-1].astype(np.uint64) << 32 | words[1:] for words in (target, source)
    )
    source_bigrams.sort()
    is_unmatched = source_bigrams.searchsorted(
        target_bigrams
    ) == source_bigrams.searchsorted(target_bigrams, "right")
    prefix_scores = lengths_to_offsets(2 - rules.words_per_edit * is_unmatched)
    end_scores = prefix_scores[rules.min_words - 1 :]
    return bool(
        (
            end_scores + 2 >= np.minimum.accumulate(prefix_scores[: len(end_scores)])
        ).any()
    )


def _select_codes_for_chains(
    chains: DataFrame, key: list[str], encoded_docs: DataFrame, planner: PassPlanner
) -> tuple[DataFrame, int]:
    """Return the codes to join on ``key`` and their byte size, prefiltered if ``chains`` is small."""
    codes = encoded_docs.select(*KEY, "n_words", "codes").toDF(*key, "n_words", "codes")
    if not is_broadcastable(chains):
        return codes, planner.corpus_bytes
    codes = codes.join(broadcast(chains.select(*key)), key, "left_semi")
    return codes, code_bytes(codes)


def _with_excerpt(
    chains: DataFrame, codes: DataFrame, key: list[str], side: str, part: KeyPartition
) -> DataFrame:
    """Add the target or source excerpt, selected by ``side``, to one partition of the chains."""
    start_byte, end_byte = (
        col(f"{side}{bound}") * CODE_DTYPE.itemsize for bound in ("first", "last")
    )
    excerpt = (
        col("codes")
        .substr(start_byte + 1, end_byte - start_byte)
        .alias(f"{side}excerpt")
    )
    return (
        part.of(chains, *key)
        .join(part.of(codes, *key), key)
        .select(*chains.columns, excerpt)
    )


def _align_passages(
    chains: DataFrame,
    encoded_docs: DataFrame,
    rules: PassageRules,
    planner: PassPlanner,
) -> DataFrame:
    """Find passages by aligning the excerpts around each chain.

    Target excerpts are joined last so that copies of the same source are spread across tasks.
    """

    def align_row(row: dict) -> Iterator[tuple]:
        target, source = (
            np.frombuffer(row[f"{side}excerpt"], CODE_DTYPE) for side in ("", "source_")
        )
        if not _may_contain_passage(target, source, rules):
            return
        anchors = map(Anchor, *(row["anchors"][field::3] for field in range(3)))
        row_chains = [list(islice(anchors, size)) for size in row["sizes"]]
        offsets = (
            row["first"],
            row["first"],
            row["source_first"],
            row["source_first"],
            0,
        )
        for passage in align_chains(
            target.tolist(), source.tolist(), row_chains, rules
        ):
            yield *map(row.get, _PAIR_KEY), *map(sum, zip(passage, offsets))

    columns = [*_PAIR_KEY, *Passage._fields]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column="excerpt"):
            if passages := [
                passage for row in chunk.to_pylist() for passage in align_row(row)
            ]:
                yield pa.record_batch(list(zip(*passages)), columns)

    def align_partition(part: KeyPartition) -> DataFrame:
        return _with_excerpt(
            chains_with_source, target_codes, KEY, "", part
        ).mapInArrow(align_batches, _bigint_ddl(columns))

    source_codes, source_bytes = _select_codes_for_chains(
        chains, _SOURCE_KEY, encoded_docs, planner
    )
    target_codes, target_bytes = _select_codes_for_chains(
        chains, KEY, encoded_docs, planner
    )
    with workspace(chains.sparkSession) as keep:
        add_source_excerpt = partial(
            _with_excerpt, chains, source_codes, _SOURCE_KEY, "source_"
        )
        chains_with_source = planner.store(source_bytes, add_source_excerpt)
        return planner.store(
            target_bytes + column_bytes(chains_with_source, "source_excerpt"),
            align_partition,
            keep,
        )


def _collect_spans() -> Column:
    return sort_array(collect_set(array("start", "end")))


def _join_to_passages(
    phrases: DataFrame, passages: DataFrame, how: str, margin: int = 0
) -> DataFrame:
    """Join each phrase to the passages that contain it, with a tolerance of ``margin`` words."""
    spans = passages.select(*KEY, col("start") - margin, col("end") + margin)
    spans = broadcast_if_small(spans.toDF("cut_id", "cut_hash", "start", "end"))
    join_condition = "key_id = cut_id AND key_hash = cut_hash AND position BETWEEN start AND end - words"
    return phrases.join(spans, expr(join_condition), how)


def _exclude_covered_phrases(phrases: DataFrame, passages: DataFrame) -> DataFrame:
    return _join_to_passages(phrases, passages, "left_anti")


def _search_passages(
    shared_phrases: DataFrame,
    encoded_docs: DataFrame,
    rules: PassageRules,
    planner: PassPlanner,
) -> Iterator[DataFrame]:
    """Yield the passages from each search stage, skipping phrases covered by earlier stages."""

    def match_phrases(phrases: DataFrame, n_bytes: int) -> DataFrame:
        return planner.store(
            n_bytes + estimate_shuffle_bytes(first_occurrences),
            lambda part: _matches(
                part.of(phrases, "seed"), part.of(first_occurrences, "seed")
            ),
        )

    def chain_and_align(
        matches: DataFrame, n_bytes: int, min_coverage: int = 0
    ) -> DataFrame:
        chains = planner.store(
            n_bytes,
            lambda part: _build_chains(part.of(matches, *KEY), rules, min_coverage),
        )
        return _align_passages(chains, encoded_docs, rules, planner)

    shared_bytes = estimate_shuffle_bytes(shared_phrases)
    first_occurrences = planner.store(
        shared_bytes,
        lambda part: _find_first_occurrences(part.of(shared_phrases, "seed")),
    )

    # Among near duplicates every seed branches, but a sample of long seeds is enough to align them fully.
    extra_words = col("words") - rules.min_words
    sampled = shared_phrases.filter(
        col("is_long") & (pmod("seed", lit(_SAMPLE_STRIDE)) <= extra_words)
    )
    sampled = match_phrases(sampled, estimate_shuffle_bytes(sampled))
    yield (passages := chain_and_align(sampled, estimate_shuffle_bytes(sampled)))

    uncovered = match_phrases(
        _exclude_covered_phrases(shared_phrases, passages), shared_bytes
    )
    # An alignment may stop just short of the passage's end, so nearby phrases bypass the coverage threshold.
    boundary_matches = _join_to_passages(
        uncovered, passages.filter("edits > 0"), "left_semi", margin=rules.min_words
    )
    boundary_matches = boundary_matches.withColumn(
        "words", greatest("words", lit(rules.least_cover))
    )
    yield (
        passages := chain_and_align(
            uncovered.union(boundary_matches),
            2 * estimate_shuffle_bytes(uncovered),
            rules.least_cover,
        )
    )

    phrases = shared_phrases.filter("NOT is_long")
    uncovered = _exclude_covered_phrases(uncovered.filter("NOT is_long"), passages)
    candidates = frames.find_first_sources(uncovered, phrases, rules, planner)
    if anchor_bytes := 2 * estimate_shuffle_bytes(candidates):
        yield (
            passages := chain_and_align(frames.anchors(candidates, rules), anchor_bytes)
        )
        candidates = frames.find_remaining_sources(
            _exclude_covered_phrases(uncovered, passages),
            phrases,
            candidates,
            rules,
            planner,
        )
        yield chain_and_align(frames.anchors(candidates, rules), anchor_bytes)


def _find(docs: DataFrame, rules: PassageRules) -> DataFrame:
    with workspace(docs.sparkSession) as keep:
        encoded_docs = encode_documents(docs.select(*doc_key(), doc_text()), rules)
        planner = PassPlanner(docs.sparkSession, code_bytes(encoded_docs))
        shared_phrases = find_shared_phrases(encoded_docs, rules, planner)
        return keep(
            reduce(
                DataFrame.union,
                _search_passages(shared_phrases, encoded_docs, rules, planner),
            ).distinct()
        )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find passages in document ``doc_id`` that duplicate text in an earlier one, ``source_id``.

    Positions are half-open word ranges, and ``edits`` is the cost of the alignment found.
    Passages may overlap. A passage repeated within a document is reported at its first occurrence.
    Words are compared case-sensitively using a 32-bit hash.
    """
    ids = (id_from_key(col("key_id")), id_from_key(col("source_id")))
    passages = _find(docs, rules).select(*ids, *Passage._fields)
    return passages.toDF("doc_id", "source_id", *Passage._fields)


def _remove_spans(texts: pa.Array, spans: pa.Array, ngram_size: int) -> pa.Array:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    results = []
    for chunk in split_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = WordSpans.split(chunk["text"])
        doc_spans = chunk["spans"]
        doc_offsets = np.repeat(
            words.offsets[:-1], doc_spans.value_lengths().fill_null(0)
        )
        bounds = doc_spans.flatten().flatten().to_numpy().reshape(-1, 2).T + doc_offsets
        removed_mask = _propagate_removals(
            words, _ranges_to_mask(*bounds, len(words.starts)), ngram_size
        )
        text_ends = words.byte_offsets[words.text_numbers() + 1]
        next_starts = np.minimum(
            np.append(words.starts, len(words.data))[1:], text_ends
        )
        keep_byte_mask = ~_ranges_to_mask(
            words.starts[removed_mask], next_starts[removed_mask], len(words.data)
        )
        remaining_text = to_binary_array(
            words.data[keep_byte_mask],
            lengths_to_offsets(run_sums(keep_byte_mask, words.byte_offsets)),
        )
        n_removed = run_sums(removed_mask, words.offsets)
        columns = [
            remaining_text.view(pa.string()),
            n_removed,
            words.counts - n_removed,
        ]
        results.append(
            pa.StructArray.from_arrays(columns, ["rest", "removed", "remaining"])
        )
    return pa.concat_arrays(results)


def _propagate_removals(
    words: WordSpans, removed_mask: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Extend ``removed_mask`` to every n-gram that duplicates a removed n-gram in the same text."""
    row_indices = words.text_numbers()
    removed_before = lengths_to_offsets(removed_mask)
    hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
    starts = np.flatnonzero(row_indices[: len(hashes)] == row_indices[ngram_size - 1 :])
    salted_hashes = hashes[starts] + row_indices[starts]
    is_removed = (
        removed_before[starts + ngram_size] - removed_before[starts] == ngram_size
    )
    is_duplicate = pc.is_in(
        salted_hashes[~is_removed], pa.array(salted_hashes[is_removed])
    )
    duplicate_starts = starts[~is_removed][is_duplicate.to_numpy(zero_copy_only=False)]
    return removed_mask | _ranges_to_mask(
        duplicate_starts, duplicate_starts + ngram_size, len(removed_mask)
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions in any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _with_passages_removed(
    docs: DataFrame, rules: PassageRules, passthrough_col: Column
) -> DataFrame:
    """Return ``passthrough_col``, the remaining ``text``, ``removed_words`` and an ``emptied`` flag."""
    passages = _find(docs, rules)
    spans = broadcast_if_small(
        passages.groupBy(*KEY).agg(_collect_spans().alias("spans")), passages.count()
    )
    docs_with_spans = docs.select(*doc_key(), "text", passthrough_col).join(
        spans, KEY, "left"
    )
    has_spans = col("spans").isNotNull()
    result_schema = "rest string, removed bigint, remaining bigint"
    remove_spans_udf = arrow_udf(
        lambda texts, spans: _remove_spans(texts, spans, rules.min_words), result_schema
    )
    # Mark the UDF nondeterministic so a filter on its result does not rerun it in a second Python worker.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    return docs_with_spans.withColumn(
        "cut", nondeterministic_udf(when(has_spans, doc_text()), "spans")
    ).select(
        docs_with_spans.columns[-2],
        when(has_spans, col("cut.rest")).otherwise(col("text")).alias("text"),
        col("cut.removed").alias("removed_words"),
        (has_spans & (col("cut.remaining") == 0)).alias("emptied"),
    )


def passage_report(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with duplicate passages removed, and ``removed_words``.

    A passage is kept in the document with the lowest id, with ties broken by text hash. Duplicate
    rows do not match each other, and repetition confined to one document is preserved. Null, empty
    and short texts are returned unchanged. Texts of any length are searched in full.
    """
    return _with_passages_removed(docs, rules, doc_id()).drop("emptied")


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Deduplicate passages as in :func:`passage_report`, dropping rows that lose all their words."""
    deduplicated = _with_passages_removed(docs, rules, struct("*").alias("row")).filter(
        "NOT emptied"
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
