"""Start one job of the live warning system, which then runs until it is stopped.

    python -m jamwatch.live segment-warnings /data/live --brokers broker:9092
    python -m jamwatch.live intersection-warnings /data/live --brokers broker:9092
    python -m jamwatch.live warning-consumer /data/live --brokers broker:9092

Both warning jobs read the raw topic and publish to one warning topic; the consumer
reads that topic and keeps history, feed and trend.  Tables and checkpoints lie
under the given folder, so a job that is started again goes on where it stopped.
Without brokers, the topics are folders of message files under the same folder.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jamwatch.sources import topics
from jamwatch.streaming import apps, sinks
from jamwatch.streaming.consumer import ConsumerTables, start_consumer


@dataclass(frozen=True)
class LiveSystem:
    """Where the system keeps its tables, and where its topics are."""

    root: str
    brokers: str | None = None
    raw_topic: str = "traffic-raw"
    warning_topic: str = "traffic-warning"
    console: bool = True

    def read(self, spark: SparkSession, topic: str, starting: str) -> DataFrame:
        """Stream a topic: from Kafka, or from its folder of message files."""
        if self.brokers:
            return topics.read_kafka_topic(spark, self.brokers, topic, starting_offsets=starting)
        return sinks.read_batch_stream(spark, f"{self.root}/topics/{topic}", topics.TOPIC_SCHEMA)

    def outputs(self, job: str) -> apps.WarningOutputs:
        return apps.WarningOutputs(
            table=f"{self.root}/{job}", bootstrap_servers=self.brokers, topic=self.warning_topic,
            topic_files=f"{self.root}/topics/{self.warning_topic}", console=self.console,
        )

    @property
    def tables(self) -> ConsumerTables:
        return ConsumerTables(*(f"{self.root}/{name}" for name in ("history", "feed", "trend")))

    def start(self, spark: SparkSession, job: str) -> StreamingQuery:
        """Start one of ``JOBS``, or go on from its checkpoint."""
        checkpoint = f"{self.root}/checkpoints/{job}"
        if job == "warning-consumer":
            return start_consumer(self.read(spark, self.warning_topic, "earliest"), self.tables, checkpoint)
        starter = {"segment-warnings": apps.start_segment_warning_job,
                   "intersection-warnings": apps.start_intersection_warning_job}[job]
        return starter(self.read(spark, self.raw_topic, "latest"), self.outputs(job), checkpoint)


JOBS = ("segment-warnings", "intersection-warnings", "warning-consumer")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, start the named job and wait until it is stopped."""
    parser = argparse.ArgumentParser(prog="jamwatch.live", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("root", help="folder of the system's tables and checkpoints, on storage every executor can reach")
    parser.add_argument("--brokers", help="Kafka bootstrap servers; without them, topics are folders of files")
    parser.add_argument("--raw-topic", default=LiveSystem.raw_topic)
    parser.add_argument("--warning-topic", default=LiveSystem.warning_topic)
    parser.add_argument("--once", action="store_true", help="stop when every message there is has been read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"jamwatch {args.job}").getOrCreate()
    query = LiveSystem(args.root, args.brokers, args.raw_topic, args.warning_topic).start(spark, args.job)
    if args.once:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()


if __name__ == "__main__":
    main()
