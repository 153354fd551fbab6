"""Structured Streaming jobs: ledger ingest, page capture, cheque counts and
live match monitoring. Each keeps its state in a checkpoint folder, so a
stopped job restarts where it left off without losing or doubling rows."""
