"""Whole jobs: the lazily wired analysis of a chain, and the jobs that write
their results (full site analysis, health gate, POS preparation, exports)."""
