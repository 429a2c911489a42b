"""rank_desc gives exactly Spark's rank(); top_k_by_rank keeps ties at the boundary."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_desc, top_k_by_rank, within_top_k


def brute_force_rank(rows, key_index, value_index):
    """1 + rows of the same key with a strictly larger value; NULL values rank after all others."""
    out = []
    for row in rows:
        key, value = (row[key_index] if key_index is not None else None), row[value_index]
        peers = [r for r in rows if key_index is None or r[key_index] == key]
        if value is None:
            larger = sum(1 for r in peers if r[value_index] is not None)
        else:
            larger = sum(1 for r in peers if r[value_index] is not None and r[value_index] > value)
        out.append(row + (1 + larger,))
    return sorted(out, key=repr)


def make_rows(n, seed, hot_share=0.0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < hot_share else rng.choice(["a", "b", "c", None])
        value = rng.choice([None, 1.0, 2.5, 2.5, 3.0, float(rng.randint(0, 40))])
        rows.append((i, key, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_global_rank_matches_brute_force(spark, seed):
    rows = make_rows(300, seed)
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    got = sorted((tuple(r) for r in rank_desc(df, "v", rank_col="rk").collect()), key=repr)
    assert got == brute_force_rank(rows, None, 2)


@pytest.mark.parametrize("seed", [4, 5])
def test_partitioned_rank_with_a_hot_key(spark, seed):
    rows = make_rows(400, seed, hot_share=0.4)
    df = spark.createDataFrame(rows, "id int, grp string, v double").repartition(7)
    got = sorted((tuple(r) for r in rank_desc(df, "v", ["grp"], "rk").collect()), key=repr)
    assert got == brute_force_rank(rows, 1, 2)


def test_rank_equals_spark_window_over_many_range_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.range(5000).select(
            (F.col("id") % 3).alias("grp"), (F.col("id") % 97 / 4).alias("v"), "id"
        )
        native = df.withColumn("rk", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("v"))))
        ours = rank_desc(df, "v", ["grp"], "rk")
        assert ours.exceptAll(native).count() == 0
        assert native.exceptAll(ours).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rank_of_empty_input_keeps_columns(spark):
    df = spark.createDataFrame([], "name string, v double")
    out = rank_desc(df, "v", rank_col="rk")
    assert out.columns == ["name", "v", "rk"]
    assert out.count() == 0


def test_top_k_keeps_ties_at_the_boundary(spark):
    # Eleven drivers: two share the tenth-best average, so rank <= 10 keeps eleven rows.
    averages = [10.0, 9.0, 8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 1.0, 0.5]
    df = spark.createDataFrame([(f"d{i}", a) for i, a in enumerate(averages)], "n string, avg double")
    out = top_k_by_rank(df, "avg", 10, rank_col="driver_rank").collect()
    assert len(out) == 11
    assert sorted(r.driver_rank for r in out)[-2:] == [10, 10]


@pytest.mark.parametrize("seed", [7, 8])
def test_top_k_matches_a_rank_filter(spark, seed):
    rows = make_rows(300, seed, hot_share=0.3)
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    for keys, key_index in (((), None), (("grp",), 1)):
        for k in (1, 3, 10, 500):
            got = sorted(
                (tuple(r) for r in top_k_by_rank(df, "v", k, "rk", keys).collect()), key=repr
            )
            want = [r for r in brute_force_rank(rows, key_index, 2) if r[-1] <= k]
            assert got == sorted(want, key=repr), (keys, k)


def test_top_k_with_a_huge_tie_keeps_every_tied_row(spark):
    # A third of the rows share the best value: all of them rank first.
    df = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(999.0)).otherwise(F.col("id") / 10).alias("v")
    )
    out = top_k_by_rank(df, "v", 10, "rk")
    assert out.filter("rk = 1").count() == 1000
    assert out.count() == 1000


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.5]), st.floats(-5, 5, allow_nan=False)),
    ),
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 6), keyed=st.booleans())
def test_rank_property(spark, rows, parts, keyed):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, grp string, v double").repartition(parts)
    keys = ["grp"] if keyed else []
    got = sorted((tuple(r) for r in rank_desc(df, "v", keys, "rk").collect()), key=repr)
    assert got == brute_force_rank(data, 1 if keyed else None, 2)


def test_within_top_k_is_top_k_without_the_rank(spark):
    rows = make_rows(200, 11, hot_share=0.3)
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    for keys in ((), ("grp",)):
        ranked = top_k_by_rank(df, "v", 5, "rk", keys).drop("rk")
        kept = within_top_k(df, "v", 5, keys)
        assert kept.columns == df.columns
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, ranked.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, k=st.integers(1, 8), keyed=st.booleans())
def test_top_k_property(spark, rows, k, keyed):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, grp string, v double")
    keys = ["grp"] if keyed else []
    got = sorted((tuple(r) for r in top_k_by_rank(df, "v", k, "rk", keys).collect()), key=repr)
    want = [r for r in brute_force_rank(data, 1 if keyed else None, 2) if r[-1] <= k]
    assert got == sorted(want, key=repr)
