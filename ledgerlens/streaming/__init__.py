"""Structured Streaming jobs that keep stored results current as rows arrive.

Every job writes through a checkpoint, so a stopped job restarts where it
left off: sources replay exactly the files of an unfinished micro-batch, and
each batch's writes are keyed by the batch id or computed from stored state
alone, so a replayed batch replaces its own output instead of adding to it.
"""
