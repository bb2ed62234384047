"""Readers, setting lookup, XML shredding and sinks."""
