"""Structured Streaming jobs: staging, keyed history, song-play fact, station traffic.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` in a way that is safe to replay: a batch either rewrites its
own partition (staging, song plays) or merges by a maximum (keyed history), and
the traffic counts live in the checkpointed aggregation state. A restart with
the same checkpoint therefore neither loses nor repeats input.
"""
