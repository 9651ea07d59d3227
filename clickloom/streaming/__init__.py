"""Structured Streaming jobs that keep warehouse tables up to date.

Each `start_*` function takes streaming DataFrames from any source and returns the running query. A stream
resumes from its checkpoint in the warehouse directory, and every write is idempotent, so an interruption
at any point causes no data loss or duplicates.

Late rows are not dropped by default, so results do not depend on batch boundaries or arrival order; the trade-off
is that state grows with the number of distinct keys. Where supported, `max_lateness` sets a watermark, which evicts
old state and drops rows that arrive later than that threshold.
"""
