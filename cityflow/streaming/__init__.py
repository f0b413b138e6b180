"""Structured Streaming jobs: landing files as they arrive, keeping latest versions and facts
current, and reporting broken payload shapes as pulls arrive."""
