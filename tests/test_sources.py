import glob
import os

import pytest

from orderlens.sources.files import (
    MissingColumnsError,
    csv_export,
    csv_scan,
    parquet_export,
    sql_over_view,
)


def test_scan_binds_columns_by_header_name(spark, tmp_path):
    path = str(tmp_path / "orders")
    df = spark.createDataFrame([("x", "o1", "c1"), ("y", "o2", None)], "extra string, order_id string, customer_id string")
    csv_export(df, path)
    got = csv_scan(spark, path, ["customer_id", "order_id"])
    assert got.columns == ["customer_id", "order_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("c1", "o1"), (None, "o2")], key=repr)
    assert all(t == "string" for _, t in got.dtypes)
    with pytest.raises(MissingColumnsError, match="order_status"):
        csv_scan(spark, path, ["order_id", "order_status"])


def test_lossless_csv_keeps_spaces_and_quotes(spark, tmp_path):
    path = str(tmp_path / "lossless")
    rows = [(1, "  padded  "), (2, 'say "hi"'), (3, "back\\slash"), (4, ""), (5, None)]
    csv_export(spark.createDataFrame(rows, "i int, v string"), path, lossless=True)
    got = {int(r.i): r.v for r in csv_scan(spark, path, lossless=True).collect()}
    # empty strings read back as null, everything else exactly
    assert got == {1: "  padded  ", 2: 'say "hi"', 3: "back\\slash", 4: None, 5: None}


def test_default_csv_trims_and_reads_empty_as_null(spark, tmp_path):
    path = str(tmp_path / "plain")
    csv_export(spark.createDataFrame([("  a  ",), ("",)], "v string"), path)
    assert sorted((r.v for r in csv_scan(spark, path).collect()), key=repr) == sorted(["a", None], key=repr)


def test_empty_export_writes_a_header(spark, tmp_path):
    path = str(tmp_path / "empty")
    csv_export(spark.createDataFrame([], "order_id string, n int"), path, single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).read().strip() == "order_id,n"


def test_single_file_and_overwrite_only_on_request(spark, tmp_path):
    path = str(tmp_path / "one")
    df = spark.range(100).selectExpr("CAST(id AS STRING) AS id").repartition(4)
    csv_export(df, path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    with pytest.raises(Exception):
        csv_export(df, path)
    csv_export(df.limit(3), path, mode="overwrite")
    assert csv_scan(spark, path).count() == 3


def test_parquet_export_is_gzip(spark, tmp_path):
    path = str(tmp_path / "pq")
    parquet_export(spark.range(10), path)
    assert glob.glob(os.path.join(path, "*.gz.parquet"))
    assert spark.read.parquet(path).count() == 10


def test_sql_over_view_binds_parameters(spark):
    df = spark.createDataFrame([("a", 5), ("b", 25), ("c", None)], "k string, d int")
    got = sql_over_view(df, "SELECT k FROM {t} WHERE d > :k", {"k": 20})
    assert [r.k for r in got.collect()] == ["b"]
    # a value that would break a spliced query is only ever a parameter
    assert sql_over_view(df, "SELECT k FROM {t} WHERE k = :v", {"v": "a' OR '1'='1"}).count() == 0
