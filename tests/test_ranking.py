from pyspark.sql import functions as F

from reelscope.operators.ranking import with_positions


def test_positions_are_whole_and_in_order_at_many_rows(spark):
    rows = spark.range(400_000).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("score"))
    placed = with_positions(rows, [F.col("score").desc(), F.col("id")]).toPandas()
    expected = placed.sort_values(["score", "id"], ascending=[False, True])
    assert expected["position"].tolist() == list(range(1, 400_001))
