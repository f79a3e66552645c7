"""Readers and writers: Parquet tables, text lines, delimited logs, JSON
lines, Kafka-shaped topic records, and text/partitioned/console sinks."""
