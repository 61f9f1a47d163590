"""Readers and writers: raw deliveries, CSV, published snapshots and shared work folders."""
