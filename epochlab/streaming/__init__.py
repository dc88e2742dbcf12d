"""Tables updated incrementally by Structured Streaming as uploads arrive.

Uploads can be arbitrarily late and must not be dropped, so a watermark could never evict state.
State is therefore persisted in tables rather than on the executors: each micro-batch appends only
its aggregated changes under its batch ID, which makes replays idempotent.
"""
