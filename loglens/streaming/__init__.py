"""Structured Streaming jobs.

Sources are replayable file streams (or Kafka, see ``loglens.sources.kafka``). Stateful
jobs keep their state in the checkpoint folder; their sinks are idempotent per micro-batch,
so a restart from the checkpoint neither loses nor double-counts rows.
"""
