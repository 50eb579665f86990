"""Detect benchmark contamination in training documents with spaced-seed hashing in pure Spark SQL.

A document is contaminated if a window of its words matches a window of a benchmark item up to a
few substitutions. Each mask ignores some window positions, and the masks are constructed so that
at least one ignores every substitution. The masked hashes of both sides are joined and each hit is
verified word by word, so there are no false negatives or false positives.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
Chinese and Japanese are written without spaces, so each of their characters counts as a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
)

from waybill.llm.cluster import workspace
from waybill.llm.documents import (
    KEY,
    broadcast_if_small,
    doc_id,
    doc_key,
    doc_text,
    to_keyed_rows,
)
from waybill.sources.scratch import materialize

# The benchmark's seeds are broadcast as a bitmap of at most this many 64-bit cells.
_BITMAP_CELLS = 2**22

# Unicode blocks for kana and Han ideographs.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD = rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]]+|\p{{L}}"

Mask = tuple[int, ...]


@dataclass(frozen=True)
class OverlapRules:
    """Overlap criteria: ``window_words`` consecutive words with at most ``substitutions`` replaced.

    Shorter items must match in full, with no higher substitution rate. There is no minimum item
    length. Short matches can occur by chance, so the report includes the overlapping word count.
    """

    window_words: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions <= self.window_words - 2:
            raise ValueError("a window must keep two words")

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions in a window of ``width`` words."""
        return self.substitutions * width // self.window_words

    def masks(self, width: int) -> list[Mask]:
        """Return the window positions included in each spaced-seed mask.

        Positions are assigned round-robin to ``allowed(width) + 2`` groups, so at least two groups
        contain no substitutions. There is one mask per pair of groups.
        """
        n_groups = self.allowed(width) + 2
        pairs = combinations(range(n_groups), 2)
        return [
            tuple(pos for pos in range(width) if pos % n_groups in pair)
            for pair in pairs
        ]


def _words() -> Column:
    return regexp_extract_all(lower(doc_text()), lit(_WORD), 0).alias("words")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _generate_seeds(
    windows: DataFrame, masks: list[Mask], keep_cols: list[str]
) -> DataFrame:
    """Generate one ``seed`` row per mask by applying it to ``hashes`` at ``position``."""
    span = max(mask[-1] for mask in masks) + 1
    window_hashes = windows.select(
        *keep_cols,
        *(get("hashes", col("position") + i).alias(f"h{i}") for i in range(span)),
    )
    seeds = (xxhash64(lit(hash(mask)), *(f"h{i}" for i in mask)) for mask in masks)
    return window_hashes.select(*keep_cols, explode(array(*seeds)).alias("seed"))


def _build_benchmark_windows(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return each distinct ``window`` with its ``wording`` and its lowest ``item_id``.

    Deduplication lets a template shared by many items join once per document, not once per item.
    """
    items = benchmark.select("item_id", _words()).filter(size("words") > 0)
    n_windows = greatest(size("words") - rules.window_words + 1, lit(1))
    exploded = items.select("*", explode(sequence(lit(1), n_windows)).alias("start"))
    return (
        exploded.groupBy(
            F.slice("words", col("start"), rules.window_words).alias("wording")
        )
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("window", xxhash64("wording"))
    )


def _find_seed_hits(
    docs: DataFrame, windows: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Find each document ``position`` that shares a seed with a benchmark ``window``."""
    width_rows = windows.select(size("wording")).distinct().collect()
    widths = sorted({rules.window_words, *(row[0] for row in width_rows)})
    hashed = windows.select(
        "window", _hash_words(col("wording")), lit(0).alias("position")
    )
    index = _generate_seeds(
        hashed.filter(size("hashes") == widths[0]), rules.masks(widths[0]), ["window"]
    )
    for width in widths[1:]:
        same_width_windows = hashed.filter(size("hashes") == width)
        index = index.union(
            _generate_seeds(same_width_windows, rules.masks(width), ["window"])
        )
    index = materialize(index)

    # posexplode_outer stops Spark from tokenizing each text again just to filter out empty arrays.
    positions = docs.select(*doc_key(), _hash_words(_words())).select(
        "*", posexplode_outer("hashes").alias("position", "first_hash")
    )
    masks = sorted({mask for width in widths for mask in rules.masks(width)})
    seeds = _prefilter_seeds(
        _generate_seeds(positions, masks, [*KEY, "position"]), index
    )
    return seeds.join(index, "seed").select(*KEY, "position", "window").distinct()


def _prefilter_seeds(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Filter seeds against a broadcast bitmap of the index before any shuffle.

    The filter allows a few false positives but no false negatives.
    """
    cell = shiftright("seed", 6).bitwiseAND(_BITMAP_CELLS - 1)
    bit = expr("shiftleft(1L, int(seed & 63))")
    bitmap = index.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))
    is_set = (cell == col("cell")) & (col("bits").bitwiseAND(bit) != 0)
    return seeds.join(broadcast(bitmap), is_set, "left_semi")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return the seed hits that pass word-by-word verification."""
    windows = materialize(_build_benchmark_windows(benchmark, rules))
    hits = materialize(_find_seed_hits(docs, windows, rules))
    candidate_keys = broadcast_if_small(materialize(hits.select(*KEY).distinct()))
    texts = (
        docs.select(*doc_key(), doc_text())
        .join(candidate_keys, KEY, "left_semi")
        .distinct()
    )

    doc_window = F.slice("words", col("position") + 1, rules.window_words).alias(
        "found"
    )
    candidates = hits.join(texts.select(*KEY, _words()), KEY).select(
        *hits.columns, doc_window
    )
    width = size("wording")
    mismatches = size(F.filter("wording", lambda word, i: word != get("found", i)))
    max_mismatches = get(
        lit(list(map(rules.allowed, range(rules.window_words + 1)))), width
    )
    return (
        candidates.join(windows, "window")
        .filter((size("found") >= width) & (mismatches <= max_mismatches))
        .select(
            *KEY,
            "position",
            width.alias("width"),
            "item_id",
            mismatches.alias("substitutions"),
        )
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    spans = collect_set(sequence("position", col("position") + col("width") - 1))
    with workspace(docs.sparkSession) as materialize_result:
        return materialize_result(
            _find_overlaps(docs, benchmark, rules)
            .groupBy(*KEY)
            .agg(
                size(array_distinct(flatten(spans)))
                .cast("bigint")
                .alias("overlap_words"),
                F.min("substitutions").alias("fewest_substitutions"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated`` flag, ``overlap_words`` count, the
    ``fewest_substitutions`` in any overlap, and the matching benchmark ``item_ids``.

    An overlap shared by several items is attributed to the lowest id. Documents and items with no
    words never match, and an empty benchmark flags no documents. Items with a null id still flag
    documents but are not listed. Duplicate items count once. Texts are never truncated.
    """
    contaminated = _find_contaminated_docs(docs, benchmark, rules)
    return (
        docs.select(*doc_key(), doc_id())
        .join(contaminated, KEY, "left")
        .select(
            "doc_id",
            col("overlap_words").isNotNull().alias("contaminated"),
            coalesce("overlap_words", lit(0)).alias("overlap_words"),
            "fewest_substitutions",
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`contamination_report`, unchanged."""
    contaminated = broadcast_if_small(
        _find_contaminated_docs(docs, benchmark, rules).select(*KEY)
    )
    return to_keyed_rows(docs).join(contaminated, KEY, "left_anti").select("row.*")
