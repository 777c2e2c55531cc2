"""Structured Streaming jobs that keep staging, the fact and monthly revenue current as drop files
arrive."""
