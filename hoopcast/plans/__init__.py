"""Whole jobs: the nightly cycle, backlog replay, store rebuilds and named jobs."""
