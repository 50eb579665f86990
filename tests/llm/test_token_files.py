"""Tests that token files round-trip the tokenizer output exactly."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_unique_text,
    text,
    write_table,
)
from waybill.llm import jobs, token_files
from waybill.llm.tokenizer import get_tokenizer_path


def test_variable_byte_encoding_uses_minimum_width():
    values = np.array(
        [0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32
    )
    control, data = token_files.encode_values(values)
    assert control.tolist() == [0b01_01_00_00, 0b11_11_10_10, 0]
    assert bytes(data[:6]) == b"\x00\xff\x00\x01\xff\xff"
    assert (
        token_files.decode_values(control, data, len(values)).tolist()
        == values.tolist()
    )


def test_corpus_round_trip_preserves_tokens_and_order(scattered_spark, tmp_path):
    spark = scattered_spark
    output_dir = tmp_path / "my tokens"
    rows = [
        (60 - n, text(generate_unique_text(n, 7 * n))) for n in range(60)
    ] + EDGE_CASE_ROWS
    rows.append((500, text(generate_unique_text("long", 40_000))))
    source_dir = write_table(documents(spark, rows), tmp_path)
    result_df = jobs.export_tokens(spark, source_dir, output_dir=str(output_dir))
    result_rows = sorted(result_df.collect(), key=lambda row: row.start)

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected_ids = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in result_rows
    ) == Counter(
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(rows, expected_ids)
    )
    non_null_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in result_rows] == [*non_null_doc_ids, None, None]
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([r.n_tokens for r in result_rows])[:-1],
    ]

    frequencies = Counter(token for ids in expected_ids for token in ids)
    ranked_tokens = sorted(frequencies, key=lambda token: (-frequencies[token], token))
    ranks_df = spark.read.parquet(f"{output_dir}/ranks")
    assert collect_row_counts(ranks_df, "rank", "token_id") == Counter(
        enumerate(ranked_tokens)
    )
    blocks = spark.read.parquet(f"{output_dir}/blocks").collect()
    assert len(blocks) > 1 and sorted(blocks) == sorted(
        blocks, key=lambda block: block.start
    )

    with pytest.raises(FileExistsError):
        jobs.export_tokens(spark, source_dir, output_dir=str(output_dir))
    # Flip one bit to check that block corruption is detected.
    block_bytes = Path(output_dir, blocks[0].file).read_bytes()[blocks[0].offset :][
        : blocks[0].size
    ]
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(block_bytes[:-1] + bytes([block_bytes[-1] ^ 1]))


def test_empty_table_exports_no_tokens(spark, tmp_path):
    result_df = jobs.export_tokens(spark, write_table(documents(spark, []), tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
