"""Structured Streaming jobs that update tables incrementally as new files arrive.

Reports can arrive years late and must still be included, so no job sets a watermark or drops late
data. Each job's result is independent of input order and micro-batch boundaries.
"""
