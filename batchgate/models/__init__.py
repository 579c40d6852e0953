"""Models trained on accepted data to detect errors that rule-based validation misses."""
