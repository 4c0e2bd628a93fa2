"""Structured Streaming forms of the warehouse jobs.

Streams read a topic — Kafka, or a folder of exported message files — and
write through ``foreachBatch`` into per-batch folders, so a replayed batch
replaces exactly what it wrote before and a restart from the checkpoint
gives the same result.
"""
