"""Batch jobs. Each reads its input, applies operators and writes the output. All are safe to rerun."""
