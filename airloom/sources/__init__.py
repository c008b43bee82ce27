"""Data sources and sinks. Every location is passed as an argument and may be any Hadoop URI."""
