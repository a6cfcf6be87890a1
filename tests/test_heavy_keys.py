import pytest
from pyspark.sql import functions as F

from classlens.operators.heavy_keys import heavy_keys, join_spread


@pytest.fixture
def plain_joins(spark):
    """Shuffled joins without adaptive execution, so that rows stay where the keys send them."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _answers(spark):
    """Made-up answers: key 0 holds a third, null a tenth, the rest have a few each."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 4999 + 1)
    return spark.range(60_000).select(key.alias("k"), F.col("id").alias("student"))


def test_heavy_keys_are_few_and_not_null(spark):
    rows = _answers(spark)
    assert [r.k for r in heavy_keys(rows, "k").collect()] == [0]
    assert heavy_keys(rows.limit(0), "k").collect() == []
    with pytest.raises(ValueError):
        heavy_keys(rows, "k", 0)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_same_rows_as_a_plain_join(spark, how):
    rows = _answers(spark)
    # Key 0 and key 7 are repeated on the right; keys from 4,000 on are missing.
    right = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    right = right.unionByName(spark.createDataFrame([(0, -1), (7, -7), (None, -9)], "k long, v long"))
    got = join_spread(rows, right, "k", heavy_keys(rows, "k"), "student", how)
    expected = rows.join(right, "k", how)
    assert got.columns == expected.columns
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_no_task_gets_the_heavy_key_alone(spark, plain_joins):
    rows = _answers(spark)
    right = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))

    def largest_share(joined):
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes) / sorted(sizes)[len(sizes) // 2]

    assert largest_share(rows.join(right, "k", "left")) > 3
    assert largest_share(join_spread(rows, right, "k", heavy_keys(rows, "k"), "student")) < 2
