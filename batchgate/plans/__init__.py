"""End-to-end jobs that read folders or tables and write to a store or to new folders."""
