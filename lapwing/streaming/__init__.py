"""Streaming jobs that update tables incrementally as files arrive.

Corrections can arrive up to a year late and must not be dropped, so no watermark could safely
evict data from Spark's state store. These jobs keep their state in tables instead. Each
micro-batch is reduced first, reads stored rows only for the affected keys, and commits under its
own batch ID; see `lapwing.streaming.runner`.
"""
