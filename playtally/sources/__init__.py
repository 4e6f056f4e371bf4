"""Readers and writers: service tables, topic archive and Kafka, event files, results log."""
