"""Readers and writers. Every format has a declared schema; nothing is inferred."""
