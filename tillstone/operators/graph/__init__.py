"""Iterative graph algorithms, checkpointed to limit recomputation after an executor failure."""
