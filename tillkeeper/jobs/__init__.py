"""Batch jobs that write to a store. Each commits its output atomically and is safe to rerun."""
