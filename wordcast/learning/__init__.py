"""Models trained on n-gram counts, running text or the keyboard log."""
