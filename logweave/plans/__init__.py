"""Composed jobs: the event graph, its (resumable, incremental) export."""
