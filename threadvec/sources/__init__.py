"""Readers and writers: table scans, raw dump lines, stop words, word models."""
