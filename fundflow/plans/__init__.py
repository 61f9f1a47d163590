"""Whole jobs: build the warehouse from a folder of raw tables and run queries on it."""
