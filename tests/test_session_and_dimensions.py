import pytest

from orderlens import session
from orderlens.operators.dimensions import broadcast_if_small, with_state


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fresh_dirs_live_under_the_configured_checkpoint_folder(spark):
    root = session.shared_root(spark)
    a, b = session.fresh_dir(spark, "x"), session.fresh_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_cut_lineage_round_trips_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    back = session.cut_lineage(df, "test")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert "Range" not in plan_of(back)


def test_broadcast_only_under_the_row_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(2000).selectExpr("id % 1000 AS k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(facts.join(broadcast_if_small(small, 10), "k"))
        assert "BroadcastHashJoin" not in plan_of(facts.join(broadcast_if_small(big, 10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_unknown_state_for_missing_buyers(spark):
    per_customer = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "customer_id string, n int")
    buyers = spark.createDataFrame([("a", " sp "), ("b", None)], "customer_id string, customer_state string")
    got = {r.customer_id: r.state for r in with_state(per_customer, buyers).collect()}
    assert got == {"a": "SP", "b": "UNKNOWN", "c": "UNKNOWN"}


def test_missing_checkpoint_folder_is_an_error_off_local_mode(monkeypatch, spark):
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
