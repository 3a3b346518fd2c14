"""The lookup store: right rows, and only the row groups that can hold them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators.joins import keyed_lookup_join
from eventlens.sources.key_store import KeyStore, write_key_store
from tests.conftest import spark_rows


def _path() -> str:
    return tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/store"


@pytest.fixture(scope="module")
def store(spark):
    """Every third number up to 60,000 in row groups of 500, in no order; 30 twice; one row without a key."""
    path = _path()
    rows = spark.range(0, 60_000, 3).unionByName(spark.createDataFrame([(30,), (None,)], "id long"))
    write_key_store(rows.select("id", F.concat(F.lit("n"), "id").alias("name"), F.lit(1).alias("unused")).orderBy(F.rand(3)), path, "id", rows_per_group=500)
    return path


def test_lookup_reads_only_row_groups_with_wanted_keys(store):
    customers = KeyStore(store, "id", ["name"])
    everything = sum(map(len, customers.row_groups(list(range(60_000))).values()))
    assert everything >= 40
    assert sum(map(len, customers.row_groups([3, 6, 9]).values())) == 1
    assert sum(map(len, customers.row_groups([59_997, 3]).values())) == 2
    assert customers.row_groups([-5, 70_000]) == {}
    got = customers([59_997, 3, 4, 30, 70_000])
    assert sorted(zip(got["id"], got["name"])) == [(3, "n3"), (30, "n30"), (30, "n30"), (59_997, "n59997")]
    assert list(customers([70_000]).columns) == ["id", "name"]


def test_lookup_join_equals_a_join(spark, store):
    facts = spark.range(0, 500).select((F.col("id") * 37 % 1000).alias("id"), F.col("id").alias("n")).unionByName(spark.createDataFrame([(None, -1)], "id long, n long"))
    names = spark.read.parquet(f"{store}/rows").select("id", "name")
    got = keyed_lookup_join(facts, "id", KeyStore(store, "id", ["name"]), names.schema, batch_size=50)
    assert spark_rows(got.select("id", "n", "name")) == spark_rows(facts.join(names, "id", "left").select("id", "n", "name"))


def test_text_keys_and_an_empty_store(spark):
    path = _path()
    write_key_store(spark.createDataFrame([("é", 1), ("", 2), ("b", None)], "k string, v long"), path, "k")
    assert sorted(KeyStore(path, "k", ["v"])(["", "é", "x"])["v"]) == [1, 2]
    path = _path()
    write_key_store(spark.createDataFrame([], "k string, v long"), path, "k")
    assert len(KeyStore(path, "k", ["v"])(["a"])) == 0
