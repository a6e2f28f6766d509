"""Incremental and streaming refreshes.

Raw payload files arriving in a landing folder are read with Structured
Streaming (checkpointed progress). Each micro-batch is decoded and appended to
a log folder; the current state is the log read through the same keep-newest
rules as the batch jobs. Because those rules pick the newest fetch per key, not
the latest arrival, a replayed or re-ordered batch cannot change the result:
restarts neither lose nor double-count data.
"""
