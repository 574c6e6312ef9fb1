"""Shared test utilities: synthetic tables, a job test harness and result comparisons."""
