"""Bulk decryption of password-protected workbooks with Spark's built-in AES functions.

Passwords are passed in the task closure, never as a column or literal, so they do not appear in query plans,
logs or tables. Keys and decrypted bytes exist only within the stage that opens the file.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    length,
    lit,
    sha1,
    startswith,
    substr,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyweir.sources import envelope
from tallyweir.sources.envelope import AES_BLOCK_SIZE

PLAIN = "plain"
DECRYPTED = "decrypted"
WRONG_PASSWORD = "wrong_password"
UNREADABLE = "unreadable"

_ENCRYPTED_VALUE_SCHEMA = "struct<key: binary, data: binary>"
_ENVELOPE_SCHEMA = (
    f"verifier {_ENCRYPTED_VALUE_SCHEMA}, verifier_hash {_ENCRYPTED_VALUE_SCHEMA}, secret {_ENCRYPTED_VALUE_SCHEMA}, hash_name string, key_size int, "
    "size bigint, segments array<binary>, error string"
)


def is_encrypted(content: Column | str = "content") -> Column:
    """Check whether the content starts with the compound file signature used by password-protected workbooks."""
    return substring(content, 1, len(envelope.CFB_SIGNATURE)) == lit(
        envelope.CFB_SIGNATURE
    )


def describe_failure(error: Exception) -> str:
    """Format the reason a file is unreadable. Re-raise ``MemoryError``, which is a task failure, not a bad file."""
    if isinstance(error, MemoryError):
        raise error
    return f"{type(error).__name__}: {error}"


def decrypt(files: DataFrame, passwords: Mapping[str, str]) -> DataFrame:
    """Replace ``content`` with the workbook's plaintext, using the password for each file's ``bank``.

    The plaintext is the first ``size`` bytes of the concatenated ``segments``, which are null if decryption
    failed. ``status`` and ``reason`` report the outcome.
    """
    envelope_col = col("envelope")
    parsed_files = files.withColumn(
        "envelope",
        _make_envelope_parser(passwords)(when(is_encrypted(), col("content")), "bank"),
    )
    status = (
        when(~is_encrypted(), PLAIN)
        .when(envelope_col.error.isNotNull(), UNREADABLE)
        .when(
            envelope_col.secret.isNotNull() & _is_password_valid(envelope_col),
            DECRYPTED,
        )
        .otherwise(WRONG_PASSWORD)
    )
    secret_key = substr(
        _decrypt_value(envelope_col.secret), lit(1), envelope_col.key_size
    )
    segments = when(col("status") == PLAIN, array("content")).when(
        col("status") == DECRYPTED,
        transform(
            envelope_col.segments,
            lambda segment: _decrypt_aes_cbc(segment, col("secret")),
        ),
    )
    password_error = when(
        envelope_col.secret.isNull(), "no password is known"
    ).otherwise("the password does not fit")
    return (
        parsed_files.withColumns({"status": status, "secret": secret_key})
        .withColumns(
            {
                "segments": segments,
                "size": coalesce(envelope_col.size, length("content")),
                "reason": when(
                    col("status") == WRONG_PASSWORD, password_error
                ).otherwise(envelope_col.error),
            }
        )
        .drop("content", "envelope", "secret")
    )


def _make_envelope_parser(passwords: Mapping[str, str]):
    schema = StructType.fromDDL(_ENVELOPE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_file(content_scalar: pa.BinaryScalar, bank: str | None) -> dict:
        content = (
            memoryview(content_scalar.as_buffer()).cast("B")
            if content_scalar.is_valid
            else None
        )
        try:
            return (
                envelope.parse_envelope(content, passwords.get(bank)) if content else {}
            )
        except Exception as error:
            return {"error": describe_failure(error)}

    @arrow_udf(schema)
    def parse_envelopes(contents: pa.Array, banks: pa.Array) -> pa.Array:
        # Use the system allocator: Arrow's default pool would retain its peak memory on top of the Python heap.
        pa.set_memory_pool(pa.system_memory_pool())
        return pa.array(map(parse_file, contents, banks.to_pylist()), arrow_type)

    return parse_envelopes


def _decrypt_aes_cbc(data: Column, key: Column) -> Column:
    """Decrypt ``data``, which is an initialization vector (IV) followed by unpadded AES-CBC blocks.

    Spark requires PKCS padding. Encrypting an empty value with the last ciphertext block as the IV produces
    the missing padding block, which is appended before decrypting.
    """
    mode, padding = lit("CBC"), lit("PKCS")
    last_block = substring(data, -AES_BLOCK_SIZE, AES_BLOCK_SIZE)
    padding_block = substring(
        aes_encrypt(lit(b""), key, mode, padding, last_block),
        -AES_BLOCK_SIZE,
        AES_BLOCK_SIZE,
    )
    return aes_decrypt(concat(data, padding_block), key, mode, padding)


def _decrypt_value(encrypted_value: Column) -> Column:
    return _decrypt_aes_cbc(encrypted_value.data, encrypted_value.key)


def _is_password_valid(envelope_col: Column) -> Column:
    verifier = _decrypt_value(envelope_col.verifier)
    sha_variant = substring(envelope_col.hash_name, len("SHA") + 1, 3).cast("int")
    digest = when(sha_variant == 1, sha1(verifier)).otherwise(
        call_function("sha2", verifier, sha_variant)
    )
    return startswith(_decrypt_value(envelope_col.verifier_hash), unhex(digest))
