"""Property tests: random text through the charset and cipher expressions, in batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.functions.charsets import encoding_class, reinterpret_latin1_as_utf8, repair_mojibake
from orderlens.functions.cipher import cbc_plaintext, cbc_token, gcm_plaintext, gcm_token
from tests.test_text_and_protection import py_class, py_reinterpret, py_repair

KEY = "0123456789abcdef"
IV = "fedcba9876543210"

texts = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40
) | st.text(alphabet=st.characters(max_codepoint=0xFF), max_size=40).map(
    lambda s: s.encode("utf-8").decode("latin-1")
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.none() | texts, min_size=1, max_size=60))
def test_charset_expressions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", encoding_class("v").alias("c"), reinterpret_latin1_as_utf8("v").alias("r"), repair_mojibake("v").alias("p")).collect()
    for r in rows:
        v = values[r.i]
        assert r.c == py_class(v)
        assert r.r == py_reinterpret(v)
        assert r.p == py_repair(v)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.none() | texts, min_size=1, max_size=60))
def test_decrypt_undoes_encrypt(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select(
        "i",
        cbc_plaintext(cbc_token("v", KEY, IV), KEY, IV).alias("cbc"),
        gcm_plaintext(gcm_token("v", KEY), KEY).alias("gcm"),
        cbc_token("v", KEY, IV).alias("tok"),
    ).collect()
    for r in out:
        assert r.cbc == values[r.i]
        assert r.gcm == values[r.i]
        assert r.tok is None or "\n" not in r.tok
