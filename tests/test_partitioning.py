"""Distributed numbering and spreading of small inputs."""

from pyspark.sql import functions as F

from matchflow.operators.partitioning import dense_index, running_min, spread


def test_dense_index_numbers_a_lopsided_group_in_order(spark):
    # Made-up names: group "big" holds almost all rows, many with equal counts.
    rows = [("big", f"n{i:05d}", i % 7) for i in range(3000)] + [("small", f"m{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, name string, c long")
    out = dense_index(df, "g", [F.col("c").desc(), F.col("name").asc()], partitions=8).toPandas()
    for group, part in out.groupby("g"):
        expected = part.sort_values(["c", "name"], ascending=[False, True]).name.tolist()
        got = part.sort_values("index").name.tolist()
        assert got == expected
        assert sorted(part["index"]) == [float(i) for i in range(len(part))]


def test_spread_only_splits_inputs_with_few_partitions(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6


def test_running_min_matches_a_sequential_scan(spark):
    import random
    random.seed(7)
    # Made-up keys with ties and missing values.
    rows = [(i // 3, i % 3, random.choice([None, random.randint(0, 1000)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long, v long")
    out = running_min(df, [F.col("a").desc(), F.col("b").asc()], "v", "m", partitions=7).toPandas()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    best, expected = None, {}
    for a, b, v in ordered:
        if v is not None:
            best = v if best is None else min(best, v)
        expected[(a, b)] = best
    got = {(r.a, r.b): (None if r.m != r.m else r.m) for r in out.itertuples()}
    assert got == expected
