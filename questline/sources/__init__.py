"""Readers and writers: input tables, CSV reports, landing partitions, feed
copies, operational ingestion and warehouse tables."""
