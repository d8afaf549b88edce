"""Structured Streaming jobs that update warehouse tables as files arrive.

Corrections can arrive months late, so these jobs set no event-time watermark and never drop late
data. Their state is stored in warehouse tables, where it can also be queried.
"""
