"""Tests for the batchgate library."""
