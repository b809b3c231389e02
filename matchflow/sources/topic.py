"""The match-results topic: publish messages to it and read it back, in batch
or as a stream.

A topic lives either on a Kafka cluster (``servers`` set; needs Spark's Kafka
connector on the classpath) or in a folder of stored topic records with the
same ``key``/``value`` columns, which is what the jobs use offline.  Readers
return Kafka's record columns either way, so the decoding and windowing code
never knows which one it is reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from matchflow.schemas import TOPIC_RECORD
from matchflow.sources import storage

MATCH_RESULTS = "match-results"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``servers``: Kafka bootstrap servers, or None for a folder-backed topic.
    ``folder``: the folder of stored records of a folder-backed topic.
    ``table``: the topic is the stored table of this name inside ``folder``, kept as one
    file or as a folder of part files.
    """

    name: str = MATCH_RESULTS
    servers: str | None = None
    folder: str | None = None
    table: str | None = None

    def __post_init__(self):
        if (self.servers is None) == (self.folder is None):
            raise ValueError("a topic needs exactly one of servers or folder")

    def _stored_files(self, spark: SparkSession, reader):
        """``reader`` (batch or streaming) on the files that hold the topic's records."""
        reader, path = reader.schema(TOPIC_RECORD), self.folder
        if self.table:
            file = f"{self.table}.parquet"
            if storage.is_folder(spark, f"{self.folder}/{file}"):
                path = f"{self.folder}/{file}"
            else:  # a stream reads folders only
                reader = reader.option("pathGlobFilter", file)
        return reader.parquet(path)

    # -- batch -------------------------------------------------------------
    def read(self, spark: SparkSession) -> DataFrame:
        """Every record of the topic, from the earliest offset."""
        if self.servers:
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
                    .option("subscribe", self.name).option("startingOffsets", "earliest")
                    .option("endingOffsets", "latest").load())
        return self._stored_files(spark, spark.read)

    # -- streaming ---------------------------------------------------------
    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None,
                    max_offsets_per_trigger: int | None = None,
                    min_partitions: int | None = None) -> DataFrame:
        """The topic as an unbounded stream, starting from the earliest offset.

        Offsets (or, for a folder, the files already read) are tracked in the
        consuming query's checkpoint, so a restarted query reads only new
        records.  ``max_offsets_per_trigger`` bounds a micro-batch (useful when
        a job starts far behind); ``min_partitions`` splits large topic
        partitions over more tasks, so decoding is not limited to one task per
        topic partition.
        """
        reader: DataStreamReader = spark.readStream
        if self.servers:
            reader = (reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
                      .option("subscribe", self.name).option("startingOffsets", "earliest")
                      .option("failOnDataLoss", "true"))
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            if min_partitions:
                reader = reader.option("minPartitions", str(min_partitions))
            return reader.load()
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return self._stored_files(spark, reader)

    def _next_offset(self, spark: SparkSession) -> int:
        """One past the highest offset that the folder holds, so none is given twice."""
        if not storage.exists(spark, self.folder):
            return 0
        highest = spark.read.schema(TOPIC_RECORD).parquet(self.folder).agg(F.max("offset")).first()[0]
        return 0 if highest is None else highest + 1

    # -- publishing --------------------------------------------------------
    def publish(self, messages: DataFrame, value: str = "value") -> int:
        """Write each row's ``value`` as one keyless message; return how many were sent.

        Kafka's batch writer flushes every producer before its task ends, so
        all messages are sent when this returns.  A folder-backed topic gets
        the records appended as new files, which a running stream of the
        topic picks up as new offsets.
        """
        obs = Observation("publish")
        records = messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.col(value).cast("binary").alias("value"),
        ).observe(obs, F.count(F.lit(1)).alias("messages"))
        if self.servers:
            (records.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
             .option("topic", self.name).save())
        else:
            (records.withColumns({
                "topic": F.lit(self.name),
                "partition": F.spark_partition_id(),
                "offset": F.monotonically_increasing_id() + self._next_offset(messages.sparkSession),
                "timestamp": F.current_timestamp(),
                "timestampType": F.lit(0),
            }).write.mode("append").parquet(self.folder))
        return int(obs.get.get("messages") or 0)


def stored_topic(folder: str, table: str | None = None, name: str = MATCH_RESULTS) -> Topic:
    """A folder-backed topic; ``table`` limits it to the stored table ``<table>.parquet``."""
    return Topic(name=name, folder=folder.rstrip("/"), table=table)
