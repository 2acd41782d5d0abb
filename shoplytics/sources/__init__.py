"""Readers and writers: raw tables, the catalog, JDBC, Kafka and key-value hashes."""
