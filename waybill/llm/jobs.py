"""Jobs that run each operator on the full tables of a source directory with default settings.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text), each stored as ``NAME.parquet``. Jobs that write files accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, lower, lpad

from waybill.llm import (
    decontamination,
    importance,
    language_model,
    packing,
    passages,
    prefix_trie,
    repetition,
    sharding,
    simhash,
    token_files,
    top_k,
    warc,
    whitening,
)
from waybill.llm.documents import doc_id, doc_text
from waybill.llm.tokenizer import load_encoder, get_tokenizer_path
from waybill.llm.vectors import quantize

SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, by how much, and with which items."""
    benchmark = read(spark, source_dir, "benchmark")
    return decontamination.contamination_report(read(spark, source_dir), benchmark)


def export_tokens(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    encoder = load_encoder(
        spark, tokenizer or get_tokenizer_path("byte_bpe_50k.json"), end_id
    )
    token_dir = token_files.write_tokens(read(spark, source_dir), encoder, output_dir)
    stored = token_files.read_tokens(spark, token_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def score_with_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a recurrent language model with a one-seventh holdout, then score all documents."""
    docs = read(spark, source_dir)
    held_out = language_model.is_held_out()
    model = language_model.train_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_pages(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages to a content-addressed WARC archive, then read it back and list the pages.

    Records are timestamped with ``captured_at`` (UTC), which defaults to the current time.
    """
    pages = read(spark, source_dir, "pages")
    records = warc.build_page_records(
        pages, captured_at or datetime.now(UTC), min_revisit_bytes
    )
    return warc.describe_pages(
        warc.read_archive(spark, warc.write_archive(records, output_dir))
    )


def reshard_documents(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Rewrite the table as shards of equal byte size, then read back and list the documents."""
    input_shards = sharding.shards_from_table(
        spark, f"{source_dir}/documents.parquet", n_shards
    )
    output_shards = sharding.load_shards(
        spark, sharding.reshard(spark, input_shards, [1] * n_shards, output_dir)
    )
    stored = sharding.read_shards(spark, output_shards)
    return stored.select("row.doc_id", "row.text", "size", "shard", "slot").select(
        doc_id(),
        "size",
        crc32(doc_text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with passages duplicated from earlier documents removed."""
    return passages.passage_report(read(spark, source_dir))


def build_training_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into pieces that fit in a training sequence."""
    tokenizer_path = tokenizer or get_tokenizer_path("word_bpe_49k.json")
    encoder = load_encoder(docs.sparkSession, tokenizer_path, end_id, chunk_bytes)
    return packing.split_into_pieces(docs, encoder, capacity)


def compute_packing_layout(
    docs: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = build_training_pieces(docs, tokenizer, end_id, capacity)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.place_pieces(checksummed, capacity)


def pack_documents(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into as few training sequences as possible and return the layout.

    The sequences themselves are written only if ``output_dir`` is set.
    """
    docs = read(spark, source_dir)
    if output_dir is None:
        return compute_packing_layout(docs, tokenizer, end_id, capacity)
    pieces = build_training_pieces(docs, tokenizer, end_id, capacity)
    return packing.write_sequences(pieces, capacity, output_dir)


def evaluate_repetition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return repetition.repetition_report(read(spark, source_dir))


def group_near_duplicates(
    spark: SparkSession,
    source_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read(spark, source_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def select_by_quality(
    spark: SparkSession,
    source_dir: str,
    *,
    fraction: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling.

    ``fraction`` defaults to the proportion of labels that are high quality.
    """
    docs = read(spark, source_dir)
    labels = read(spark, source_dir, "labels")
    is_high_quality = col("quality") == 1
    if fraction is None:
        fraction = labels.agg(
            coalesce(avg(is_high_quality.cast("int")), lit(1.0))
        ).first()[0]
    log_ratios = importance.fit_log_ratios(
        importance.filter_by_ids(docs, labels.filter(is_high_quality)), docs
    )
    return importance.resample(docs, log_ratios, fraction, seed)


def search_embeddings(
    spark: SparkSession,
    source_dir: str,
    *,
    k: int = 5,
    scale: int = 256,
    query_every: int = 50,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query vector.

    Query vectors have ids divisible by ``query_every``. The quantization step is ``1 / scale``.
    """
    vectors = quantize(read(spark, source_dir, "embeddings"), scale)
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return top_k.top_k_inner_products(queries, vectors, k)


def whiten_embeddings(
    spark: SparkSession, source_dir: str, *, components: int = 32
) -> DataFrame:
    """Project the embeddings onto their leading principal components, scaled to unit variance."""
    embeddings = read(spark, source_dir, "embeddings")
    model = whitening.fit_whitening(embeddings, components)
    return whitening.whiten(embeddings, model).select("vec_id", "whitened")


def map_conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List conversation prefixes and the number of words that sharing each prefix would save."""
    return prefix_trie.prefix_trie(read(spark, source_dir, "conversations"))
