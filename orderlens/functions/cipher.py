"""Column encryption tokens built from Spark's ``aes_encrypt`` / ``aes_decrypt``.

Two token formats are offered:

* **Compatibility (CBC)**: AES in CBC mode with PKCS#7 padding and a fixed,
  caller-supplied 16-byte IV that is *not* stored in the token, written as
  standard Base64 without line breaks. Equal values give equal tokens, so the
  tokens can still be joined on; this also means they leak equality and CBC
  carries no integrity check. Use it only where the legacy format is required.
* **Authenticated (GCM)**: Spark's default AES-GCM with a random nonce per value.
  Tokens are randomized and tampering is detected on decryption.

Keys passed as literals appear (hex encoded) in query plans; set
``spark.sql.redaction.string.regex`` to hide them from ``explain`` output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.util import as_col

IV_BYTES = 16
VALID_KEY_BYTES = (16, 24, 32)


def as_key_bytes(key) -> bytes:
    """Key material as bytes, checked for an AES key length up front.

    ``try_aes_decrypt`` would otherwise hide a bad key length as null results.
    """
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in VALID_KEY_BYTES:
        raise ValueError(f"AES keys are 16, 24 or 32 bytes long, got {len(raw)}")
    return raw


def as_iv_bytes(iv) -> bytes:
    raw = iv.encode("utf-8") if isinstance(iv, str) else bytes(iv)
    if len(raw) != IV_BYTES:
        raise ValueError(f"a CBC initialization vector is {IV_BYTES} bytes long, got {len(raw)}")
    return raw


def _binary_literal(raw: bytes) -> Column:
    return F.lit(bytearray(raw))


def _base64_one_line(data) -> Column:
    # Spark's base64 may wrap long output with CRLF; tokens are single-line.
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")


def cbc_token(value, key, iv) -> Column:
    """Compatibility token of a string: AES-CBC/PKCS#7 of its UTF-8 bytes, IV not stored."""
    encrypted = F.aes_encrypt(
        as_col(value).cast("binary"),
        _binary_literal(as_key_bytes(key)),
        F.lit("CBC"),
        F.lit("PKCS"),
        _binary_literal(as_iv_bytes(iv)),
    )
    # aes_encrypt puts the IV in front of the ciphertext; the legacy token has none.
    return _base64_one_line(F.substr(encrypted, F.lit(IV_BYTES + 1)))


def cbc_plain_bytes(token, key, iv) -> Column:
    """Decrypted bytes of a compatibility token, or null when it cannot be decoded or decrypted."""
    raw = F.try_to_binary(as_col(token), F.lit("base64"))
    return F.try_aes_decrypt(
        F.concat(_binary_literal(as_iv_bytes(iv)), raw),
        _binary_literal(as_key_bytes(key)),
        F.lit("CBC"),
        F.lit("PKCS"),
    )


def cbc_plaintext(token, key, iv) -> Column:
    """Plaintext of a compatibility token, or null when it does not decrypt to valid UTF-8.

    CBC has no integrity check, so a wrong key occasionally still yields valid
    padding; requiring valid UTF-8 catches most of those.
    """
    return F.try_validate_utf8(cbc_plain_bytes(token, key, iv).cast("string"))


def gcm_token(value, key) -> Column:
    """Randomized, authenticated token: Base64 of nonce, ciphertext and tag (AES-GCM)."""
    return _base64_one_line(F.aes_encrypt(as_col(value).cast("binary"), _binary_literal(as_key_bytes(key))))


def gcm_plaintext(token, key) -> Column:
    """Plaintext of a GCM token, or null when it was altered or the key is wrong."""
    raw = F.try_to_binary(as_col(token), F.lit("base64"))
    decrypted = F.try_aes_decrypt(raw, _binary_literal(as_key_bytes(key)))
    return F.try_validate_utf8(decrypted.cast("string"))


def fail_on_bad_token(token, plaintext, message: str) -> Column:
    """The plaintext, raising an error for a non-null token whose plaintext is null."""
    return F.when(
        as_col(token).isNotNull() & plaintext.isNull(), F.raise_error(F.lit(message))
    ).otherwise(plaintext)
