"""Column protection operators: tokenize, restore, decrypt leniently, rotate keys, audit round trips.

All of them are projections with Spark's AES expressions (see
:mod:`orderlens.functions.cipher`), evaluated on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.charsets import reinterpret_latin1_as_utf8
from orderlens.functions.cipher import (
    cbc_plaintext,
    cbc_token,
    fail_on_bad_token,
    gcm_plaintext,
    gcm_token,
)


def encrypt_columns(df: DataFrame, columns, key, iv=None) -> DataFrame:
    """Replace ``columns`` with Base64 tokens; nulls stay null.

    With ``iv`` the deterministic compatibility format (AES-CBC, IV not stored)
    is used; without it, randomized authenticated AES-GCM.
    """
    if iv is None:
        return df.withColumns({c: gcm_token(c, key) for c in columns})
    return df.withColumns({c: cbc_token(c, key, iv) for c in columns})


def decrypt_columns(df: DataFrame, columns, key, iv=None, on_error: str = "raise") -> DataFrame:
    """Restore token columns.

    ``on_error="raise"`` fails the job on any non-null token that does not
    decode, decrypt and read as UTF-8; ``on_error="null"`` turns it into null.
    """
    def plain(c):
        return gcm_plaintext(c, key) if iv is None else cbc_plaintext(c, key, iv)

    if on_error == "raise":
        return df.withColumns({c: fail_on_bad_token(c, plain(c), f"undecryptable token in column {c}") for c in columns})
    if on_error == "null":
        return df.withColumns({c: plain(c) for c in columns})
    raise ValueError("on_error is 'raise' or 'null'")


def decrypt_leniently(tokens: DataFrame, column: str, key, iv, quarantine_dir: str | None = None, id_column: str = "contact_id") -> DataFrame:
    """Decrypt one token column without failing: status 'null', 'ok' or 'bad' per row.

    Rows with status 'bad' are written with their token to ``quarantine_dir``.
    CBC cannot detect every wrong key: a token may decrypt to valid but garbled text.
    """
    plain = cbc_plaintext(column, key, iv)
    status = F.when(F.col(column).isNull(), "null").when(plain.isNotNull(), "ok").otherwise("bad")
    staged = tokens.select(id_column, F.col(column).alias("token"), plain.alias(column), status.alias("status"))
    if quarantine_dir is not None:
        staged.where(F.col("status") == "bad").select(id_column, "token").write.parquet(quarantine_dir)
    return staged.select(id_column, column, "status")


def rotate_keys(tokens: DataFrame, columns, old_key, old_iv, new_key, new_iv, quarantine_dir: str | None = None) -> DataFrame:
    """Re-encrypt token columns under a new key; rows with any undecryptable token are set aside.

    Those rows are written unchanged to ``quarantine_dir`` and left out of the result.
    """
    plain = {c: cbc_plaintext(c, old_key, old_iv) for c in columns}
    failed = F.lit(False)
    for c in columns:
        failed = failed | (F.col(c).isNotNull() & plain[c].isNull())
    flagged = tokens.withColumn("_failed", failed)
    if quarantine_dir is not None:
        flagged.where("_failed").drop("_failed").write.parquet(quarantine_dir)
    good = flagged.where(~F.col("_failed")).drop("_failed")
    return good.withColumns({c: cbc_token(cbc_plaintext(c, old_key, old_iv), new_key, new_iv) for c in columns})


def audit_cipher_roundtrip(df: DataFrame, column: str, key, iv=None, by: Sequence[str] = ()) -> DataFrame:
    """Per group: non-null values, values the blind charset fix changes, and values whose
    reinterpreted text does not survive encryption and decryption (0 when the cipher is sound)."""
    present = df.where(F.col(column).isNotNull())
    staged = present.select(*by, F.col(column).alias("_m"), reinterpret_latin1_as_utf8(column).alias("_r"))
    if iv is None:
        roundtrip = gcm_plaintext(gcm_token("_r", key), key)
    else:
        roundtrip = cbc_plaintext(cbc_token("_r", key, iv), key, iv)
    return staged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("_r") != F.col("_m")).alias("charset_changed"),
        F.count_if(~roundtrip.eqNullSafe(F.col("_r"))).alias("cipher_mismatch"),
    )
