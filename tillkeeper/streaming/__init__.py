"""Structured Streaming versions of the batch jobs.

No watermarks are used, so results stay exact with arbitrarily late or duplicate rows. Streams
persist their state in store tables rather than in executor state, which would grow unbounded.
"""
