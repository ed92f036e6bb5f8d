"""Continuous jobs on Structured Streaming.

Every job reads its source as a stream with a declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes each
micro-batch with ``foreachBatch`` into a folder keyed by batch id, so a
replayed batch overwrites its own output and the result stays exact.
Runs default to ``trigger(availableNow=True)``: process what is there and
stop; a scheduler or a long-running driver can use a processing-time
trigger instead.
"""
