"""PII redaction for logs and exports, and column-level encryption for data at rest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from waybill.functions.cipher import Cipher
from waybill.sources.spec import TableSpec

# Placeholder for masked values. Redaction also applies it to null and empty values.
MASK = "***MASKED***"


def redact_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Mask the columns in ``spec.masked`` and drop those in ``spec.secret``."""
    columns = [name for name in df.columns if name not in spec.secret]
    return df.select(
        *(lit(MASK).alias(name) if name in spec.masked else name for name in columns)
    )


def redact_image(image: Column, spec: TableSpec) -> Column:
    """Apply the table's redaction policy to a row image struct. A null image stays null."""
    for name in spec.masked:
        image = image.withField(name, lit(MASK))
    return image.dropFields(*spec.secret) if spec.secret else image


def encrypt_columns(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> DataFrame:
    """Replace string columns with binary ciphertext."""
    return df.withColumns({name: cipher.encrypt(col(name)) for name in columns})


def decrypt_columns(df: DataFrame, columns: Sequence[str], cipher: Cipher) -> DataFrame:
    """Decrypt columns encrypted by :func:`encrypt_columns`. A wrong key yields nulls."""
    return df.withColumns({name: cipher.decrypt(col(name)) for name in columns})


def ciphertext_of(name: str) -> str:
    """Return the name of the binary column that stores a string column's ciphertext."""
    return f"{name}_encrypted"


def include_ciphertext_names(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return ``names`` followed by any of their :func:`ciphertext_of` columns present in ``df``."""
    return [
        *names,
        *(column for column in map(ciphertext_of, names) if column in df.columns),
    ]


@dataclass(frozen=True)
class ColumnEncryption:
    """The client ``columns`` to encrypt at rest, and their cipher if the job has the key.

    Ciphertext is stored in a separate binary column, and the string column holds the mask. The
    schema therefore identifies encrypted data, so plaintext is never mistaken for ciphertext.
    Encrypted and plaintext rows can share a table, and readers without the key see masked values.
    """

    cipher: Cipher | None = None
    columns: Sequence[str] = ()

    def _stored(self, plaintexts: Mapping[str, Column]) -> dict[str, Column]:
        storage_columns = {
            ciphertext_of(name): lit(None).cast("binary") for name in plaintexts
        }
        for name, plaintext in plaintexts.items() if self.cipher else ():
            storage_columns[ciphertext_of(name)] = self.cipher.encrypt(plaintext)
            storage_columns[name] = when(plaintext.isNotNull(), MASK)
        return storage_columns

    def seal(self, df: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
        """Encrypt the configured columns for storage. Without the key, they remain plaintext."""
        names = (prefix + name for prefix in prefixes for name in self.columns)
        return df.withColumns(self._stored({name: col(name) for name in names}))

    def seal_images(self, changes_df: DataFrame) -> DataFrame:
        """Encrypt the ``old`` and ``new`` row images of change records, as in :meth:`seal`."""

        def encrypt_image(image: Column) -> Column:
            fields = self._stored({name: image[name] for name in self.columns})
            return reduce(
                lambda acc, field: acc.withField(*field), fields.items(), image
            )

        return changes_df.withColumns(
            {name: encrypt_image(col(name)) for name in ("old", "new")}
        )

    def open(self, df: DataFrame) -> DataFrame:
        """Decrypt stored rows and drop the ciphertext. Without the key, values remain masked."""
        names = [name for name in self.columns if ciphertext_of(name) in df.columns]
        for name in names if self.cipher else ():
            decrypted = self.cipher.decrypt_or_fail(col(ciphertext_of(name)))
            df = df.withColumn(name, coalesce(decrypted, name))
        return df.drop(*map(ciphertext_of, names))
