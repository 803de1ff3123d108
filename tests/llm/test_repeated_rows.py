"""Data skew tests where duplicates of a single row, including its ID, make up most of the table."""

from collections import Counter

from pyspark.sql import functions as F

from sensorframe.llm.line_dedup import remove_repeated_lines
from sensorframe.llm.sharding import assign_shards

N_ROWS, N_OTHERS = 8000, 80
FOOTER = "a line that every document ends with"


def skewed_documents(spark):
    doc_id = F.least("id", F.lit(N_OTHERS))
    text = F.concat(F.lit("document "), doc_id.cast("string"), F.lit(f"\n{FOOTER}"))
    return spark.range(N_ROWS, numPartitions=8).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


def max_rows_per_task(rows):
    return max(Counter(row.task for row in rows).values())


def test_sharding_distributes_hot_key_across_tasks_and_shards(spark):
    actual = (
        assign_shards(skewed_documents(spark), 4, F.lit(1))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.shard, row.slot) for row in actual) == [
        divmod(n, N_ROWS // 4) for n in range(N_ROWS)
    ]
    assert all(
        (row.shard, row.slot) == (0, row.doc_id)
        for row in actual
        if row.doc_id < N_OTHERS
    )
    assert max_rows_per_task(actual) <= N_ROWS / 2


def test_line_dedup_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    actual = (
        remove_repeated_lines(skewed_documents(spark))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = {f"document {n}": 1 for n in range(1, N_OTHERS)}
    expected |= {f"document 0\n{FOOTER}": 1, f"document {N_OTHERS}": N_ROWS - N_OTHERS}
    assert Counter(row.text for row in actual) == expected
    assert max_rows_per_task(actual) <= N_ROWS / 2
