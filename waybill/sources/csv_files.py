"""Read and write UTF-8 CSV files with a header, preserving string values exactly.

Quoting follows RFC 4180, so a quoted field may contain commas, doubled quotes and line breaks.
Whitespace is not trimmed. An unquoted empty field is null, and ``""`` is the empty string. Spark
cannot split files with multiline records, so large loads should be supplied as many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CORRUPT_RECORD_COLUMN = "_unreadable_record"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write scalar columns as CSV to a new directory. Timestamps keep microsecond precision."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    string_df.write.options(header=True, **_CSV_OPTIONS).csv(output_dir)


def read_csv(spark: SparkSession, path: str, expected_schema: StructType) -> DataFrame:
    """Read a CSV file or directory, keeping the ``expected_schema`` columns found in its header.

    Values remain strings because Spark's CSV type conversion would parse ``1,5`` as 15. Each record
    also gets its ``position``, its CSV text as ``payload``, and a ``reason`` of ``malformed`` if it
    has too many or too few fields. All files must have the same header.

    Each action on the result parses the files again, so materialize it before reusing it.
    """
    # Spark reads empty fields and ``nullValue`` as null. Override its default to preserve ``""``.
    options = _CSV_OPTIONS | {
        "header": True,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COLUMN]]
    )
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    raw_df = reader.csv(path, schema, mode="PERMISSIVE", enforceSchema=False)

    fields = [raw_df[i] for i in range(len(header))]
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    return raw_df.select(
        *(name for name in expected_schema.names if name in header),
        monotonically_increasing_id().alias("position"),
        coalesce(corrupt_record, to_csv(struct(*fields), _CSV_OPTIONS)).alias(
            "payload"
        ),
        when(corrupt_record.isNotNull(), "malformed").alias("reason"),
    )
