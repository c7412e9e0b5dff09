"""Batch jobs that write data. All are idempotent except the producer, which appends."""
