"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

# These column names are also used internally by the operators or by Spark itself.
CONFLICTING_COLUMNS = [
    "row",
    "key_id",
    "kept",
    "spans",
    "shard",
    "size",
    "file",
    "_metadata",
    "a.b",
]

# Nulls, blanks, unusual whitespace, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "Ünï cödé  İΣ 　 x́ 🙂, it's <|endoftext|> 12\x00 a\x1c b\u0085 c.  \n\nD"),
    (904, "twice delivered"),
    (904, "twice delivered"),
    (905, "one id"),
    (905, "two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**40), "one"),
]


def generate_unique_text(seed, n_words):
    """Generate a list of random words that shares no phrase with those of other seeds."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ko",
        "mi",
        "tu",
        "ré",
        "san",
        "lo",
        "vek",
        "di",
        "zu",
        "pha",
        "ny",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def split_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def ascii_lower(value):
    return (value or "").encode().lower().decode()


def documents(spark, rows):
    """Create a two-partition DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS``."""
    ddl = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` int" for name in CONFLICTING_COLUMNS),
        ]
    )
    extended_rows = [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(extended_rows, 2), ddl)


def write_table(df, directory, name="documents"):
    df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_columns_preserved(df):
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {row[2:] for row in df.collect()} <= {tuple(range(len(CONFLICTING_COLUMNS)))}
