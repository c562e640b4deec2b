"""Steps that must not move or recompute more than they need, on made-up rows."""

import pytest
from pyspark.sql import functions as F
from threadvec.plans import queries
from threadvec.sources import dump


def test_lines_that_lie_together_are_parsed_by_several_tasks(spark):
    lines = spark.range(0, 9000, 1, 1).select(F.col("id").cast("string").alias("line"))
    spread = dump.spread_lines(lines)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
    assert spread.distinct().count() == 9000
    assert dump.spread_lines(lines.limit(0)).count() == 0
