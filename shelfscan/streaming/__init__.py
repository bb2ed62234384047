"""The loads run as Structured Streaming queries over arriving feed files."""
