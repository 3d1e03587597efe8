"""Structured Streaming jobs: scoring as requests arrive and stateful prediction reuse."""
