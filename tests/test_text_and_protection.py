import pytest
from pyspark.sql import functions as F

from orderlens.functions.charsets import encoding_class, reinterpret_latin1_as_utf8, repair_mojibake
from orderlens.functions.cipher import cbc_plaintext, cbc_token, gcm_plaintext, gcm_token
from orderlens.plans import protection as P
from orderlens.operators.text import text_columns
from orderlens.plans import text_quality as T


def py_reinterpret(v):
    if v is None:
        return None
    safe = "".join(c if ord(c) <= 0xFF else "?" for c in v)
    return safe.encode("latin-1").decode("utf-8", errors="replace")


def py_class(v):
    if v is None:
        return "null"
    if "�" in v:
        return "lossy"
    if all(ord(c) < 0x80 for c in v):
        return "ascii"
    if all(ord(c) <= 0xFF for c in v):
        try:
            v.encode("latin-1").decode("utf-8")
            return "mojibake"
        except UnicodeDecodeError:
            return "clean"
    return "clean"


def py_repair(v):
    return py_reinterpret(v) if py_class(v) == "mojibake" else v


# Edge values: mojibake once and twice, correct accents, mixed text, symbols
# beyond Latin-1, text already holding U+FFFD and an encoded surrogate.
EDGE_VALUES = [
    "plain", "caf\xe9", "caf\xc3\xa9", "caf\xc3\x83\xc2\xa9", "\xe9 \xc3\xa9", "5 €",
    "\U0001f600", "caf�", "\xed\xa0\x80", "", None, "  S\xc3\xa3o Paulo \n",
]


def test_expressions_match_python_on_edge_values(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_VALUES], "v string")
    rows = df.select(
        "v", encoding_class("v").alias("c"), reinterpret_latin1_as_utf8("v").alias("r"), repair_mojibake("v").alias("p")
    ).collect()
    for row in rows:
        assert row.c == py_class(row.v), row.v
        assert row.r == py_reinterpret(row.v), row.v
        assert row.p == py_repair(row.v), row.v


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_review_jobs_match_python_brute_force(spark, request, data):
    d = request.getfixturevalue(data)
    reviews = spark.read.parquet(f"{d}/order_reviews.parquet").collect()
    expect_re = sorted(
        (r.review_id, r.order_id, py_reinterpret(r.review_comment_title), py_reinterpret(r.review_comment_message))
        for r in reviews
    )
    got_re = sorted(tuple(r) for r in T.reinterpret_review_charset(spark, d).collect())
    assert got_re == expect_re
    expect_fix = sorted(
        (r.review_id, r.order_id, py_repair(r.review_comment_title), py_repair(r.review_comment_message)) for r in reviews
    )
    assert sorted(tuple(r) for r in T.repair_review_encoding(spark, d).collect()) == expect_fix
    audit = {}
    for r in reviews:
        key = (r.review_score, py_class(r.review_comment_message))
        n, ch = audit.get(key, (0, 0))
        changed = r.review_comment_message is not None and py_reinterpret(r.review_comment_message) != r.review_comment_message
        audit[key] = (n + 1, ch + int(changed))
    got = {(r.review_score, r.encoding_class): (r.values, r.would_change) for r in T.audit_review_encoding(spark, d).collect()}
    assert got == audit


def test_all_columns_audit_matches_python(spark, mid_dir):
    expect = {}
    for table in T.AUDITED_TABLES:
        df = spark.read.parquet(f"{mid_dir}/{table}.parquet")
        cols = text_columns(df)
        for row in df.select(*cols).collect():
            for c in cols:
                key = (table, c, py_class(row[c]))
                expect[key] = expect.get(key, 0) + 1
    got = {(r.table_name, r.column_name, r.encoding_class): r.values for r in T.encoding_audit_all_columns(spark, mid_dir).collect()}
    assert got == expect
    assert ("buyers", "customer_id", "ascii") not in got


def test_repaired_table_write_changes_only_mojibake(spark, mid_dir):
    got = T.repair_reviews_table_write(spark, mid_dir)
    assert got.columns == [f.name for f in spark.read.parquet(f"{mid_dir}/order_reviews.parquet").schema.fields]
    src = spark.read.parquet(f"{mid_dir}/order_reviews.parquet").collect()
    expect = sorted(
        tuple(py_repair(v) if k in T.REVIEW_TEXT_COLUMNS else v for k, v in r.asDict().items()) for r in src
    )
    assert sorted(tuple(r) for r in got.collect()) == expect


def test_city_cleanup_counts(spark, mid_dir):
    buyers = spark.read.parquet(f"{mid_dir}/buyers.parquet").collect()
    raw, clean = {}, {}
    for b in buyers:
        st = (b.customer_state.strip().upper() if b.customer_state is not None else "UNKNOWN") or ""
        raw.setdefault(st, set())
        clean.setdefault(st, set())
        if b.customer_city is not None:
            raw[st].add(b.customer_city)
            clean[st].add(py_repair(b.customer_city).strip(" \t\n\r\f\x0b").lower())
    got = {r.state: (r.raw_cities, r.clean_cities) for r in T.buyer_city_cleanup(spark, mid_dir).collect()}
    assert got == {s: (len(raw[s]), len(clean[s])) for s in raw}
    assert all(c <= r for r, c in got.values())


# Published AES-128-CBC vectors for the made-up key and IV of the compatibility format.
VECTORS = [
    ("", "PEks7dlUzDg/PT7pPnKEhA=="),
    ("hello", "e+3OsGVfOJQQaXifNkYgkQ=="),
    ("caf\xe9", "qWbXDWmMB48fVeRPoyUqYQ=="),
    ("x" * 48, "QzzjYHSsvCy5pu50dP3+mxCdMAYUGJ/zI4uhm/PQGwiRy5ZLzeSm4wNKKk4AfTXwcNfJRq5whvIT5omBQgiOPA=="),
    ("AUTOMOBILE", "bhFNmHTA89K0AaTfuPWYFw=="),
    ("BUILDING", "aDv0086gyiGU9wAKVBezhA=="),
]


def test_cbc_tokens_match_vectors_and_round_trip(spark):
    df = spark.createDataFrame([(p, t) for p, t in VECTORS] + [(None, None)], "p string, t string")
    rows = df.select(
        "p", "t", cbc_token("p", P.DEMO_KEY, P.DEMO_IV).alias("tok"), cbc_plaintext("t", P.DEMO_KEY, P.DEMO_IV).alias("back")
    ).collect()
    for r in rows:
        assert r.tok == r.t
        assert r.back == r.p


def test_bad_tokens_decrypt_to_null(spark):
    # Made-up damaged tokens: invalid Base64, truncated, and not a token at all.
    df = spark.createDataFrame([("e+3OsGVfOJQQaXifNkYgkQ==!!",), ("e+3OsGVfOJQQaXif",), ("AAAA",), (None,)], "t string")
    assert [r.b for r in df.select(cbc_plaintext("t", P.DEMO_KEY, P.DEMO_IV).alias("b")).collect()] == [None] * 4
    with pytest.raises(ValueError):
        cbc_token("t", "short", P.DEMO_IV)


def test_gcm_tokens_are_randomized_and_authenticated(spark):
    df = spark.createDataFrame([("same",), ("same",), (None,)], "v string")
    rows = df.select("v", gcm_token("v", P.DEMO_KEY).alias("t")).collect()
    assert rows[0].t != rows[1].t and rows[2].t is None
    toks = spark.createDataFrame([(r.t,) for r in rows], "t string")
    back = toks.select(
        gcm_plaintext("t", P.DEMO_KEY).alias("ok"),
        gcm_plaintext("t", P.DEMO_NEW_KEY).alias("wrong"),
        gcm_plaintext(F.concat(F.lit("A"), F.expr("substring(t, 2)")), P.DEMO_KEY).alias("tampered"),
    ).collect()
    assert [r.ok for r in back] == ["same", "same", None]
    assert all(r.wrong is None for r in back)


def test_contact_jobs(spark, mid_dir):
    original = sorted(tuple(r) for r in spark.read.parquet(f"{mid_dir}/buyer_contacts.parquet").select(*P.CONTACT_SCHEMA).collect())
    assert sorted(tuple(r) for r in P.decrypt_contacts_roundtrip(spark, mid_dir).collect()) == original
    enc = P.encrypt_contacts_cbc(spark, mid_dir).collect()
    assert all("\n" not in (v or "") for r in enc for v in r[2:])
    gcm = P.encrypt_contacts_gcm(spark, mid_dir)
    back = P.decrypt_columns(gcm, P.CONTACT_COLUMNS, P.DEMO_KEY)
    assert sorted(tuple(r) for r in back.collect()) == original


def test_strict_decrypt_fails_on_bad_token(spark):
    df = spark.createDataFrame([(1, "AAAA")], "contact_id long, email string")
    with pytest.raises(Exception):
        P.decrypt_columns(df, ["email"], P.DEMO_KEY, P.DEMO_IV).collect()


def test_pseudonymized_tokens_join_back(spark, mid_dir):
    from orderlens.plans import lateness

    got = P.pseudonymized_late_customers(spark, mid_dir)
    buyers = spark.read.parquet(f"{mid_dir}/buyers.parquet").select(
        "customer_id", cbc_token("customer_id", P.DEMO_KEY, P.DEMO_IV).alias("customer_token")
    )
    per_customer = lateness.late_orders_per_customer(spark, mid_dir)
    joined = got.join(buyers, "customer_token").join(per_customer.withColumnRenamed("late_orders", "n"), "customer_id")
    assert joined.where("n != late_orders").count() == 0
    assert got.count() == per_customer.count()


def test_cipher_audit_has_no_mismatch(spark, mid_dir):
    rows = P.cipher_roundtrip_audit(spark, mid_dir).collect()
    assert rows and all(r.cipher_mismatch == 0 for r in rows)
    msgs = spark.read.parquet(f"{mid_dir}/order_reviews.parquet").where("review_comment_message is not null").collect()
    assert sum(r.values for r in rows) == len(msgs)
    assert sum(r.charset_changed for r in rows) == sum(py_reinterpret(m.review_comment_message) != m.review_comment_message for m in msgs)
