"""Read the reading topic from Kafka as a stream of raw payload messages.

The rows have the stored ``reading_messages`` shape (seq, topic,
kafka_partition, kafka_offset, broker_time, value) so every payload job runs
on them unchanged.  The topic is read from the earliest offset, values only;
``seq`` orders records by offset within a partition and interleaves
partitions (``offset * partitions + partition``), which is the arrival
order the detectors need per meter when a meter's records share a partition.

Needs Spark's Kafka connector on the classpath (``spark-sql-kafka``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscope.config import configure

INPUT_TOPIC = "sensor-readings"
# Room for the partition number in seq, which is unique for topics of up to 65,536 partitions.
PARTITION_BITS = 16


def read_messages(spark: SparkSession, bootstrap_servers: str, topic: str = INPUT_TOPIC,
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"),
    )
