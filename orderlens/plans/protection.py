"""Protection of personal columns: tokenize, restore, rotate keys, and audit round trips.

Every job is a projection with Spark's AES expressions, so it runs in the scan's
stage on every executor; no key or value passes through Python.

``DEMO_KEY`` and ``DEMO_IV`` are made-up, public test parameters; they are the
defaults only so that the published test vectors reproduce. Pass real key
material in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.cipher import cbc_token
from orderlens.operators.deliveries import late_rows
from orderlens.operators.dimensions import buyer_states
from orderlens.operators.protection import (
    audit_cipher_roundtrip,
    decrypt_columns,
    encrypt_columns,
)
from orderlens.sources.tables import read_table

# Made-up test parameters (ASCII): AES-128 key and CBC initialization vector.
DEMO_KEY = "0123456789abcdef"
DEMO_IV = "fedcba9876543210"
# Made-up replacement key for the rotation example.
DEMO_NEW_KEY = "abcdef0123456789"

CONTACT_COLUMNS = ("full_name", "email", "phone", "street_address", "delivery_note")
CONTACT_SCHEMA = ("contact_id", "customer_id") + CONTACT_COLUMNS


def _contacts(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "buyer_contacts").select(*CONTACT_SCHEMA)


def encrypt_contacts_cbc(spark: SparkSession, data_dir: str, key=DEMO_KEY, iv=DEMO_IV) -> DataFrame:
    """Contacts with personal columns as deterministic compatibility tokens."""
    return encrypt_columns(_contacts(spark, data_dir), CONTACT_COLUMNS, key, iv)


def encrypt_contacts_gcm(spark: SparkSession, data_dir: str, key=DEMO_KEY) -> DataFrame:
    """Contacts with personal columns as randomized, authenticated tokens."""
    return encrypt_columns(_contacts(spark, data_dir), CONTACT_COLUMNS, key)


def decrypt_contacts_roundtrip(spark: SparkSession, data_dir: str, key=DEMO_KEY, iv=DEMO_IV) -> DataFrame:
    """Protect the contacts, then restore them; any token that fails to decrypt fails the job."""
    protected = encrypt_contacts_cbc(spark, data_dir, key, iv)
    return decrypt_columns(protected, CONTACT_COLUMNS, key, iv, on_error="raise")


def cipher_roundtrip_audit(spark: SparkSession, data_dir: str, key=DEMO_KEY, iv=DEMO_IV) -> DataFrame:
    """Per review score: messages, charset changes by the blind fix, and cipher round-trip mismatches."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return audit_cipher_roundtrip(reviews, "review_comment_message", key, iv, by=("review_score",))


def pseudonymized_late_customers(spark: SparkSession, data_dir: str, key=DEMO_KEY, iv=DEMO_IV) -> DataFrame:
    """Late-delivery customers with ids replaced by deterministic tokens, plus state and late orders.

    Tokenizing ``buyers.customer_id`` with the same key and IV joins to these rows exactly.
    """
    late = late_rows(read_table(spark, data_dir, "purchase_orders")).select("customer_id", "order_id").dropDuplicates()
    per_customer = late.groupBy("customer_id").agg(F.count(F.lit(1)).alias("late_orders"))
    with_state = per_customer.join(buyer_states(read_table(spark, data_dir, "buyers")), "customer_id", "left")
    return with_state.select(cbc_token("customer_id", key, iv).alias("customer_token"), "state", "late_orders")

