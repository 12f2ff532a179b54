"""Streaming tables updated as files arrive. Checkpoints are stored in the lake, so a stopped query can resume."""
