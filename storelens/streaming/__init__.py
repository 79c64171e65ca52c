"""Structured Streaming jobs: order files landing over time, and the loyalty
event log arriving in micro-batches.

Every job keeps its progress in a checkpoint folder, so a restart after a stop
resumes where it left off, and every write is idempotent per micro-batch, so a
batch that is run again after a failure neither loses nor repeats rows.
"""
