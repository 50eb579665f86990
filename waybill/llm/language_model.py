"""Score documents with a recurrent language model trained on the full corpus.

Texts are tokenized into ASCII-lowercased words followed by an end token. Every training token is
counted, and the counts stay in a distributed table. The network predicts the most frequent words
directly. Other words fall into 256 groups keyed by their last byte: the network predicts the group,
and the word's probability within it is estimated with add-one smoothing. Every text therefore has a
probability, regardless of vocabulary size.

Training runs for one epoch, with documents hash-partitioned into shards of a fixed target size. In
each round, a set of shards trains in parallel from the current weights, and the results are
averaged. The first round uses one shard and each later round four times as many as the previous,
since better-trained weights tolerate more divergence before averaging. The model therefore depends
on the corpus, not on how it is partitioned into files and tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from math import log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from waybill.llm.cluster import broadcast_model, workspace
from waybill.llm.documents import doc_id, doc_text
from waybill.llm.gru import GruModel, Trainer
from waybill.llm.texts import (
    WordSpans,
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    run_sums,
    text_bytes,
)
from waybill.sources.scratch import materialize

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = b""
_GROUPS = 256
_CHUNK_BYTES = 2**23
_TRAINING_CHUNK_BYTES = 2**19
_ROUND_GROWTH = 4
_WEIGHT_BLOCKS = 16
_TASKS_PER_SUM = 1024
_SUM_DDL = "block bigint, team bigint, tokens bigint, total array<float>"


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    ``rates`` are the per-round learning rates; the last applies to all remaining rounds. Counts for
    the ``shared_words`` most frequent words are broadcast; the rest are looked up with a join.
    """

    predicted_words: int = 4096
    shared_words: int = 2**18
    hidden: int = 16
    classes: int = 32
    lanes: int = 256
    window: int = 16
    shard_tokens: int = 2**20
    rates: tuple[float, ...] = (0.03, 0.03, 0.03, 0.01)
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, their counts, and the mapping from any word to a network symbol.

    ``symbols`` has an entry for each of the top ``n_predicted`` words, each group and the end token.
    ``group_sizes`` is the sum of count + 1 over each group's words, including one unseen word.
    """

    words: pa.Array
    counts: np.ndarray
    n_predicted: int
    symbols: np.ndarray
    group_sizes: np.ndarray

    def look_up(
        self, words: WordSpans, top_n: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank in the ``top_n`` words (or -1) and its index into ``symbols``."""
        ranks = pc.index_in(words.values, self.words[:top_n]).fill_null(-1).to_numpy()
        group_indices = self.n_predicted + words.data[words.ends - 1].astype(np.int32)
        return ranks, np.where(
            (ranks >= 0) & (ranks < self.n_predicted), ranks, group_indices
        )

    def spell(self, words: WordSpans, symbol_indices: np.ndarray) -> pa.Array:
        """Encode each text as symbols plus an end token, packed in the smallest dtype that fits."""
        compact_symbols = self.symbols.astype(np.min_scalar_type(len(self.symbols)))
        symbols = compact_symbols[np.insert(symbol_indices, words.offsets[1:], -1)]
        return to_binary_array(symbols, lengths_to_offsets(words.counts + 1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and corpus statistics; ``counts`` has every ``word`` and its count ``n``."""

    network: GruModel
    lexicon: Vocabulary
    counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def is_held_out() -> Column:
    """Return whether a document is in the one-seventh holdout set. Null ids are never held out."""
    return (crc32(doc_id().cast("string")) % 7).eqNullSafe(2)


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans.split(pc.ascii_lower(texts))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            counts = _words(chunk["text"]).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "n"])
            yield pa.record_batch({"word": [_END_TOKEN], "n": [chunk.num_rows]})

    partial_counts = texts.mapInArrow(count_partition_tokens, "word binary, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_vocabulary(
    word_counts: DataFrame, n_documents: int, settings: ModelSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and the add-one smoothed frequency of each symbol.

    N tokens yield fewer than sqrt(2N) distinct counts, so the histogram is safe to collect.
    """
    count_cutoff = 0
    remaining_slots = settings.shared_words
    for count, n_words in sorted(
        word_counts.groupBy("n").count().collect(), reverse=True
    ):
        if (remaining_slots := remaining_slots - n_words) < 0:
            count_cutoff = count
            break
    frequent = word_counts.filter(col("n") > count_cutoff).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    words = frequent["word"].combine_chunks()
    counts = frequent["n"].to_numpy()
    n_predicted = min(settings.predicted_words, len(counts))

    group_sizes = np.ones(_GROUPS, np.int64)
    group_totals = word_counts.groupBy(substring("word", -1, 1)).agg(
        F.sum(col("n") + 1)
    )
    for last_byte, size in group_totals.collect():
        group_sizes[last_byte[0]] += size
    data, offsets = text_bytes(words[:n_predicted])
    np.subtract.at(group_sizes, data[offsets[1:] - 1], counts[:n_predicted] + 1)

    frequencies = np.concatenate(
        [counts[:n_predicted] + 1, group_sizes, [n_documents + 1]]
    )
    frequency_order = np.argsort(-frequencies, kind="stable")
    symbols = np.argsort(frequency_order).astype(np.int32)
    return (
        Vocabulary(words, counts, n_predicted, symbols, group_sizes),
        frequencies[frequency_order],
    )


def _encode_documents(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Return each document's packed ``symbols`` and ``lot``, the hash used to shard and sort it."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocab)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = broadcast_vocab.value
        for chunk in split_batches(batches):
            words = _words(chunk["text"])
            symbols = local_vocab.spell(
                words, local_vocab.look_up(words, local_vocab.n_predicted)[1]
            )
            yield pa.record_batch({"lot": chunk["lot"], "symbols": symbols})

    texts = docs.select(xxhash64(doc_id(), doc_text()).alias("lot"), doc_text())
    return texts.mapInArrow(encode_partition, "lot bigint, symbols binary")


def _iter_training_chunks(
    documents: Iterable[bytes], symbol_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Concatenate whole documents into chunks of a few hundred thousand symbols."""
    buffer = bytearray()
    for document in documents:
        if len(buffer) >= _TRAINING_CHUNK_BYTES:
            yield np.frombuffer(buffer, symbol_dtype).astype(np.int32)
            buffer = bytearray()
        buffer += document
    yield np.frombuffer(buffer, symbol_dtype).astype(np.int32)


def _train_round(
    shards: DataFrame, network: GruModel, rate: float, settings: ModelSettings
) -> np.ndarray:
    """Train on each shard independently and return the mean weights, weighted by token count."""
    broadcast_network = broadcast_model(shards.sparkSession, network)
    symbol_dtype = np.min_scalar_type(network.n_symbols)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_deltas = np.zeros_like(broadcast_network.value.weights)
        tokens = 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in groupby(rows, itemgetter("shard")):
            local_network = deepcopy(broadcast_network.value)
            tokens_before = tokens
            trainer = Trainer(local_network, rate, settings.lanes, settings.window)
            for symbols in _iter_training_chunks(
                map(itemgetter("symbols"), shard), symbol_dtype
            ):
                trainer.learn(symbols)
                tokens += len(symbols)
            weighted_deltas += (
                local_network.weights - broadcast_network.value.weights
            ) * (tokens - tokens_before)
        if tokens:
            task_group = TaskContext.get().partitionId() // _TASKS_PER_SUM
            for block, total in enumerate(
                np.array_split(weighted_deltas, _WEIGHT_BLOCKS)
            ):
                yield _build_sum_batch(block, task_group, tokens, total)

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        totals = pc.list_flatten(rows["total"]).to_numpy().reshape(rows.num_rows, -1)
        tokens = pc.sum(rows["tokens"]).as_py()
        return pa.table(
            _build_sum_batch(rows["block"][0].as_py(), 0, tokens, totals.sum(axis=0))
        )

    sorted_shards = shards.repartition("shard").sortWithinPartitions("shard", "lot")
    sums = sorted_shards.mapInArrow(train_partition, _SUM_DDL)
    for keys in (["block", "team"], ["block"]):
        sums = sums.groupBy(*keys).applyInArrow(merge_partial_sums, _SUM_DDL)
    sums = sums.toArrow().sort_by("block")
    broadcast_network.destroy()
    if not sums.num_rows:
        return network.weights
    return (
        network.weights
        + pc.list_flatten(sums["total"]).to_numpy() / sums["tokens"][0].as_py()
    )


def _build_sum_batch(
    block: int, team: int, tokens: int, total: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block], "team": [team], "tokens": [tokens], "total": [total]}
    )


def _train_network(
    network: GruModel, encoded_docs: DataFrame, n_tokens: int, settings: ModelSettings
) -> None:
    """Train the network in place, round by round, until every shard has been processed."""
    n_shards = -(-n_tokens // settings.shard_tokens)
    sharded_docs = encoded_docs.withColumn("shard", pmod("lot", lit(n_shards)))
    rates = chain(settings.rates, repeat(settings.rates[-1]))
    first_shard = 0
    round_size = 1
    while first_shard < n_shards:
        shards = sharded_docs.filter(
            col("shard").between(first_shard, first_shard + round_size - 1)
        )
        network.weights = _train_round(shards, network, next(rates), settings)
        first_shard = first_shard + round_size
        round_size = round_size * _ROUND_GROWTH


def train_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on every row of ``docs``, including duplicates. Empty input yields a uniform model.

    Counts are exact, and weights are independent of partitioning up to rounding error.
    """
    with workspace(docs.sparkSession) as keep:
        counts = keep(_count_tokens(docs.select(doc_text())))
        is_end = col("word") == lit(_END_TOKEN)
        totals = counts.agg(
            F.sum(when(is_end, col("n"))), F.sum("n"), F.count("*")
        ).first()
        n_documents, n_tokens, n_distinct = (total or 0 for total in totals)
        vocab, frequencies = _build_vocabulary(
            counts.filter(~is_end), n_documents, settings
        )
        end_symbol = int(vocab.symbols[-1])
        network = GruModel(
            frequencies, end_symbol, settings.hidden, settings.classes, settings.seed
        )

        if settings.rates:
            _train_network(
                network, materialize(_encode_documents(docs, vocab)), n_tokens, settings
            )
    return LanguageModel(network, vocab, counts, n_documents, n_tokens, n_distinct)


def _look_up_texts(texts: pa.Array, vocab: Vocabulary) -> pa.RecordBatch:
    """Return each text's vocabulary statistics, symbols and out-of-vocabulary ``rare_words``."""
    words = _words(texts)
    ranks, symbol_indices = vocab.look_up(words)
    log_counts = np.log10(np.append(vocab.counts, 0) + 1)[ranks]
    log_sizes = np.append(np.zeros(vocab.n_predicted), np.log10(vocab.group_sizes))
    log_shares = np.where(
        symbol_indices < vocab.n_predicted, 0, log_counts - log_sizes[symbol_indices]
    )
    n_rare = run_sums(ranks < 0, words.offsets)
    rare_offsets = lengths_to_offsets(n_rare).astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": words.counts + 1,
            "n_common": words.counts - n_rare,
            "log_counts": run_sums(log_counts, words.offsets),
            "log_shares": run_sums(log_shares, words.offsets),
            "symbols": vocab.spell(words, symbol_indices),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, words.values.filter(ranks < 0)
            ),
        }
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine batches into tables, flushing whenever the buffer reaches ``size`` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        buffer.append(batch)
        if (remaining_bytes := remaining_bytes - batch.nbytes) <= 0:
            yield pa.Table.from_batches(buffer)
            buffer, remaining_bytes = [], size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _predict_log_probs(packed_symbols: pa.ChunkedArray, network: GruModel) -> pa.Array:
    """Return the network's log10 probability for each row. Duplicate rows are scored only once."""
    distinct = packed_symbols.combine_chunks().dictionary_encode()
    data, offsets = text_bytes(distinct.dictionary)
    symbols = data.view(np.min_scalar_type(network.n_symbols))
    scores = network.log10_likelihoods(symbols, offsets // symbols.itemsize)
    return pa.array(scores).take(distinct.indices)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and the log10
    probability of each text under an add-one unigram baseline (``base_score``) and the model (``score``).

    A null or empty text consists of just the end token. Texts of any length are scored in full,
    without resetting the hidden state. Rows are scored independently, so ids may be null or duplicated.
    """
    broadcast_network, broadcast_vocab = (
        broadcast_model(docs.sparkSession, part)
        for part in (model.network, model.lexicon)
    )

    def look_up_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = chunk["text"].dictionary_encode()
        features = _look_up_texts(texts.dictionary, broadcast_vocab.value).take(
            texts.indices
        )
        return features.add_column(0, "doc_id", chunk["doc_id"])

    # The network runs one step per token of the longest text in a batch. Symbols are smaller than
    # raw text, so several chunks can be batched together to amortize those steps.
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(
            map(look_up_chunk, split_batches(batches, _CHUNK_BYTES)), _CHUNK_BYTES
        ):
            log_probs = _predict_log_probs(rows["symbols"], broadcast_network.value)
            scores = rows.drop_columns("symbols").append_column(
                "log_predicted", log_probs
            )
            yield from scores.to_batches()

    scored = docs.select(doc_id(), doc_text()).mapInArrow(
        score_partition,
        "doc_id bigint, n_tokens bigint, n_common bigint, log_counts double, "
        "log_shares double, rare_words array<binary>, log_predicted double",
    )
    with workspace(docs.sparkSession) as keep:
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        rare_word_stats = (
            scored.select("row", explode("rare_words").alias("word"))
            .join(model.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(col("n") + 1)).alias("log_rare"),
            )
        )
        joined = scored.join(rare_word_stats, "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        log_counts = col("log_counts") + col("log_rare") + log10(model.n_documents + 1)
        log_total = log10(model.n_tokens + model.n_distinct + 1)
        return keep(
            joined.select(
                "doc_id",
                "n_tokens",
                (col("n_common") + col("n_rare") + int(model.n_documents > 0)).alias(
                    "n_known"
                ),
                (log_counts - col("n_tokens") * log_total).alias("base_score"),
                (col("log_predicted") + col("log_shares") + col("log_rare")).alias(
                    "score"
                ),
            )
        )
