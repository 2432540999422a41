"""Batch sinks: Parquet tables, JSON-lines message folders and text topics.

Writers return the written table read back, so a job's result is what it
stored.  Message folders hold one JSON text per line, the file stand-in for a
topic; ``write_topic`` sends the same ``value`` column to Kafka when a broker
is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back with the written schema, so an empty result (no files) still has its columns.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_messages(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a ``value`` column as text lines, one message per line."""
    messages.select("value").write.mode(mode).text(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column (and an optional ``key``) to a Kafka topic."""
    cols = ["value"] + (["key"] if "key" in messages.columns else [])
    (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_jdbc(
    rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000,
    column_types: str | None = None,
) -> None:
    """Append rows to a JDBC table in batches (the history store's database form).

    ``column_types`` (``createTableColumnTypes``) sizes text columns, for
    example ``"grade VARCHAR(20), level VARCHAR(20)"``.
    """
    writer = rows.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
