"""Structured Streaming jobs: the same operators on an unbounded log.

Every job checkpoints at a stable path, so a stopped job resumes where it left off, and every
sink is exactly-once in effect: file sinks commit through their metadata log, and
``foreachBatch`` sinks only append rows whose reduction (a maximum, or a de-duplication by batch
id) makes a replayed micro-batch change nothing.
"""
