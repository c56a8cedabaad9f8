"""Streaming jobs that update tables incrementally as files arrive.

Sources revise values long after delivery, so most jobs must accept arbitrarily late data and cannot
use a watermark to evict state. They keep state in stored tables rather than in executor memory,
and each micro-batch recomputes only the affected groups. Batches are applied idempotently, which
together with checkpointing gives exactly-once results across restarts.
Only ``closing`` uses a watermark to emit final results.

Each job returns the state of its table when the stream terminates.
"""
