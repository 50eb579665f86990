"""Encryption and redaction of client and employee PII for safe storage and sharing."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waybill.errors import ConfigurationError
from waybill.functions.cipher import KEY_SIZES, Cipher
from waybill.functions.logic import any_null
from waybill.operators import privacy
from waybill.operators.privacy import ColumnEncryption, ciphertext_of
from waybill.sources.catalog import CLIENTS, EMPLOYEES
from waybill.sources.warehouse import Warehouse


def resolve_encryption_key(key: bytes | None, warehouse_dir: str | None) -> bytes:
    """Return ``key``, falling back to an ephemeral key only if the output is not persisted."""
    if key is None and warehouse_dir is not None:
        raise ConfigurationError(
            "a key is needed to publish encrypted data that can be read again"
        )
    return _ephemeral_key() if key is None else key


def _ephemeral_key() -> bytes:
    return secrets.token_bytes(max(KEY_SIZES))


def get_client_encryption(
    warehouse: Warehouse, key: bytes | None, compared: Sequence[str] = ()
) -> ColumnEncryption:
    """Return the column encryption settings for reading and writing the clients table.

    With a key, encryption covers ``address`` and any columns that are already encrypted. Raises
    ``ConfigurationError`` if the key is wrong, or missing when a ``compared`` column is encrypted.
    """
    cipher = None if key is None else Cipher(warehouse.spark, key)
    encrypted_columns = []
    if warehouse.is_published(CLIENTS.name):
        clients = warehouse[CLIENTS.name]
        encrypted_columns = [
            name for name in CLIENTS.masked if ciphertext_of(name) in clients.columns
        ]
    for name in encrypted_columns:
        ciphertexts = clients.select(ciphertext_of(name))
        if _is_wrong_key(cipher, ciphertexts) if cipher else name in compared:
            raise ConfigurationError(
                f"the right key is needed to read the clients' {name}"
            )
    return ColumnEncryption(
        cipher, sorted({*encrypted_columns, "address"} if cipher else encrypted_columns)
    )


def _is_wrong_key(cipher: Cipher, ciphertexts: DataFrame) -> bool:
    """Return whether ``cipher`` fails to decrypt a sample value.

    One value is enough: every job passes this check before encrypting, so a column has one key.
    """
    sample = ciphertexts.dropna().limit(1)
    return not sample.filter(cipher.decrypt(sample[0]).isNull()).isEmpty()


def read_decrypted_clients(
    warehouse: Warehouse, key: bytes | None, compared: Sequence[str] = CLIENTS.masked
) -> DataFrame:
    """Read the clients table, decrypted with the settings from :func:`get_client_encryption`."""
    return get_client_encryption(warehouse, key, compared).open(warehouse[CLIENTS.name])


def ensure_clients_encrypted(warehouse: Warehouse, key: bytes) -> ColumnEncryption:
    """Ensure that every client's phone and address are encrypted at rest with ``key``."""
    current_encryption = get_client_encryption(warehouse, key)
    target_encryption = ColumnEncryption(current_encryption.cipher, CLIENTS.masked)
    clients = warehouse[CLIENTS.name]
    ciphertext_columns = list(map(ciphertext_of, target_encryption.columns))
    if not (
        set(ciphertext_columns) <= set(clients.columns)
        and clients.filter(any_null(*ciphertext_columns)).isEmpty()
    ):
        with warehouse.transaction() as transaction:
            transaction.replace(
                CLIENTS.name, target_encryption.seal(current_encryption.open(clients))
            )
    return target_encryption


def encrypt_client_data(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Encrypt every client's phone and address with ``key``.

    Publishes ``postal_clients_encrypted`` and returns a round-trip check for each client: both
    decrypted values, plus the result of decrypting the phone with a wrong key (null).
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cipher = Cipher(spark, resolve_encryption_key(key, warehouse_dir))
    with warehouse.transaction() as transaction:
        encrypted = privacy.encrypt_columns(
            read_decrypted_clients(warehouse, key), CLIENTS.masked, cipher
        )
        transaction.replace("postal_clients_encrypted", encrypted)
    phone_wrong_key = (
        Cipher(spark, _ephemeral_key()).decrypt(col("phone")).alias("phone_wrong_key")
    )
    stored_clients = warehouse["postal_clients_encrypted"].select(
        "id", *CLIENTS.masked, phone_wrong_key
    )
    return privacy.decrypt_columns(stored_clients, CLIENTS.masked, cipher)


def export_redacted_people(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export clients and employees for analysts, redacting phones, addresses and password hashes.

    Publishes ``postal_clients_redacted`` and ``employees_redacted``, and returns their union.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    with warehouse.transaction() as transaction:
        for spec in (CLIENTS, EMPLOYEES):
            redacted = privacy.redact_columns(warehouse[spec.name], spec)
            transaction.replace(f"{spec.name}_redacted", redacted)
    clients, employees = (
        warehouse[f"{name}_redacted"].withColumn("table_name", lit(name))
        for name in (CLIENTS.name, EMPLOYEES.name)
    )
    return clients.unionByName(employees, allowMissingColumns=True).select(
        "table_name",
        "id",
        "last_name",
        "first_name",
        "middle_name",
        "phone",
        "address",
        "login",
    )
