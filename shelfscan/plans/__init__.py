"""The business jobs, composed from ``shelfscan.operators``."""
