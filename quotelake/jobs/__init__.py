"""Batch jobs that write to the lake. Each is safe to interrupt and rerun."""
