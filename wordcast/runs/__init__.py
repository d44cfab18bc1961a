"""The restartable file-to-file pipeline: count, join, calculate and sort."""
