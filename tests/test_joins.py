from orderlens.operators.joins import deals_evenly, hot_keys, salted_join


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_equals_plain_join(spark):
    # Made-up skewed input: key "hot" holds most rows, plus a null key and a key with no match.
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)], "k string, v int"
    )
    small = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B"), (None, "N")], "k string, w string")
    assert hot_keys(big, "k", 10) == {"hot": 10}
    for how in ("inner", "left"):
        assert _rows(salted_join(big, small, "k", how, partitions=10)) == _rows(big.join(small, "k", how))


def test_salted_join_without_hot_keys(spark):
    big = spark.createDataFrame([(str(i), i) for i in range(50)], "k string, v int")
    small = spark.createDataFrame([(str(i), i * 2) for i in range(0, 50, 2)], "k string, w int")
    assert hot_keys(big, "k", 10) == {}
    assert _rows(salted_join(big, small, "k", "left", partitions=10)) == _rows(big.join(small, "k", "left"))


def test_precomputed_hot_keys_give_the_same_join(spark):
    # Made-up skewed input: key "hot" holds most rows.
    big = spark.createDataFrame([("hot", i) for i in range(200)] + [("a", 1)], "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("a", "A")], "k string, w string")
    hot = hot_keys(big, "k", 4)
    assert _rows(salted_join(big, small, "k", hot=hot)) == _rows(big.join(small, "k"))


def test_a_hot_key_is_spread_in_proportion_to_the_partitions(spark):
    # Made-up skewed input: one key holds a tenth of the rows, all others one row each.
    big = spark.range(2000).selectExpr("if(id < 200, -1, id) AS k")
    assert [hot_keys(big, "k", n) for n in (5, 50, 200)] == [{}, {-1: 5}, {-1: 20}]


def test_many_null_keys_are_not_hot(spark):
    # Made-up skewed input: most rows have no key.
    big = spark.range(1000).selectExpr("if(id < 800, null, if(id < 950, -1, id)) AS k")
    assert hot_keys(big, "k", 20) == {-1: 3}


def test_rows_deal_evenly_unless_one_key_is_hot(spark):
    rows = spark.range(10_000).selectExpr("id", "if(id < 9000, id, -1) AS k", "if(id < 5000, id, -1) AS hot")
    assert [deals_evenly(rows, *keys, partitions=8) for keys in (["id"], ["k"], ["hot"], ["id", "hot"])] == [True, True, False, True]
    assert deals_evenly(rows.limit(0), "id", partitions=8)
