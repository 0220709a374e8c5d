"""Batch shortest-path search over tables of route requests."""
