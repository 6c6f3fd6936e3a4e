"""Global positions over more rows than one range sample covers."""

from pyspark.sql import functions as F

from linkrank.operators.ordering import with_positions


def test_positions_with_other_columns(spark):
    rows = spark.range(200_000).select(((F.col("id") * 7919) % 200_003).alias("key"), F.col("id").cast("string").alias("name"))
    got = with_positions(rows, [F.col("key")], running_sum="key", partitions=7)
    order = "row_number() OVER (ORDER BY key)"
    total = "sum(key) OVER (ORDER BY key)"
    wrong = got.selectExpr("*", f"{order} AS want", f"{total} AS total").where("position != want OR running_key != total")
    assert got.count() == 200_000
    assert wrong.count() == 0
