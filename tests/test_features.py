"""Rounding, ranking and the train/test split rules of the feature stage."""

from collections import Counter

from pyspark.sql import functions as F

from clearwell.operators import features as feat


def test_round_ratio_half_even(spark):
    df = spark.createDataFrame([(1, 8), (5, 100000 * 2), (3, 200000), (-7, 3), (2, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(feat.round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.125, 0.00002, 0.00002, -2.33333, 0.66667]


def test_split_law(spark):
    rows = []
    for cust, n in (("a", 1), ("b", 2), ("c", 10), ("d", 7)):
        for p in range(n):
            for s in range(3):
                rows.append((1, cust, 100 * ord(cust) + p, s))
    f = spark.createDataFrame(rows, "account_id bigint, customer string, payment_id bigint, subset_number int")
    out = feat.split_train_test(f, 0.7, 42).toPandas()
    per_pay = out.groupby(["customer", "payment_id"]).split.nunique()
    assert (per_pay == 1).all()
    train = Counter(out[out.split == "train"].drop_duplicates(["customer", "payment_id"]).customer)
    assert train == {"a": 1, "b": 1, "c": 7, "d": 4}
    again = feat.split_train_test(f, 0.7, 42).toPandas()
    assert sorted(map(tuple, out.values.tolist())) == sorted(map(tuple, again.values.tolist()))


def test_class_weights(spark):
    t = spark.createDataFrame([(1, 0)] * 6 + [(1, 1)] * 2, "account_id bigint, output int")
    got = {r["output"]: r["weight"] for r in feat.class_weights(t).collect()}
    assert got == {0: 8 / 12, 1: 8 / 4}
    got = {r["output"]: r["weight"] for r in feat.class_weights(t, 3).collect()}
    assert got == {0: 1.0, 1: 3.0}


def test_split_of_a_large_customer_equals_one_window(spark):
    from pyspark.sql import Window

    rows = [(1, "big", p, 0) for p in range(5000)] + [(1, "small", 10_000 + p, 0) for p in range(3)]
    f = spark.createDataFrame(rows, "account_id bigint, customer string, payment_id bigint, subset_number int")
    got = feat.split_train_test(f, 0.7, 42)
    cust = Window.partitionBy("account_id", "customer")
    order = cust.orderBy(F.xxhash64(F.lit(42), "payment_id"), "payment_id")
    k, n = F.row_number().over(order), F.count(F.lit(1)).over(cust)
    want = f.select(*feat.CAND, F.when((k == 1) | (k / n <= 0.7), "train").otherwise("test").alias("split"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.filter("customer = 'big' AND split = 'train'").count() == 3500
