"""Tests that stateful operator input and output packets stay bounded in size, regardless of samples per block."""

import pytest
from pyspark.sql import functions as F

from sensorframe.settings import Windowing
from sensorframe.streaming import block_state, packets
from sensorframe.streaming.sinks import StreamOutput

N_SAMPLES = 9600
MAX_PACKET_BYTES = 32 << 10


@pytest.fixture
def feeds(spark, tmp_path):
    samples_df = spark.range(N_SAMPLES, numPartitions=1).selectExpr(
        "1 AS key", "id AS sample_idx", "double(id) AS x"
    )
    samples_df.write.parquet(f"{tmp_path}/feed")
    stream = spark.readStream.schema(samples_df.schema).parquet(f"{tmp_path}/feed")
    return [stream, stream.withColumnRenamed("x", "y")]


@pytest.fixture
def packet_sizes(spark, tmp_path, monkeypatch):
    """Return a function that runs a stream without unpacking its packets and returns their payload sizes."""
    monkeypatch.setattr(
        packets, "unpack", lambda df, *_: df.select(F.length("payload").alias("size"))
    )
    return lambda stream: [
        row.size
        for row in StreamOutput(spark, str(tmp_path)).append("sizes", stream).collect()
    ]


def test_large_key_group_is_deduplicated_and_packed_into_bounded_packets(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "id % 2 AS key", "int(id % 20002) AS position"
    )
    df = df.withColumn("x", F.when(F.col("position") % 7 > 0, F.col("position") / 2))
    record_dtype = packets.build_record_dtype([("position", "int"), ("x", "double")])
    packed_df = packets.pack_samples(df, ["key"], record_dtype)
    assert max(len(row.payload) for row in packed_df.collect()) <= MAX_PACKET_BYTES
    assert sorted(packets.unpack(packed_df, ["key"], record_dtype).collect()) == sorted(
        df.distinct().collect()
    )


def test_joined_samples_are_emitted_in_bounded_packets(feeds, packet_sizes):
    sizes = packet_sizes(block_state.join_feed_samples(feeds, ["key"]))
    assert max(sizes) <= MAX_PACKET_BYTES and sum(sizes) == N_SAMPLES * 3 * 8


def test_oversized_windows_are_emitted_one_per_packet(feeds, packet_sizes):
    three_axis_feed = feeds[0].selectExpr("*", "x AS u", "x AS v")
    sizes = packet_sizes(
        block_state.emit_complete_windows(
            [three_axis_feed, feeds[1]], ["key"], Windowing()
        )
    )
    assert sizes == [8 + 4 * 1200 * 8] * 15
