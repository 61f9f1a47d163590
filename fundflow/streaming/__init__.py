"""Structured Streaming jobs over delivered event and referral files."""
