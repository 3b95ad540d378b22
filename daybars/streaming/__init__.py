"""Tables updated incrementally by Structured Streaming as quotes and shards arrive.

Corrections can arrive months late, so no watermark could safely evict a bar from Spark's state store,
which would end up duplicating the entire history. The stored tables therefore serve as the state.
Each micro-batch is committed as the table version matching its batch number, which makes replays
idempotent, and historical bars add no cost until a batch affects them.
"""
