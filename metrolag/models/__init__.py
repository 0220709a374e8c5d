"""Train, compare, persist and apply the delay models."""
