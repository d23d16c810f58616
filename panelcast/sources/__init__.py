"""Readers and writers: stored tables, raw files, versioned stores."""
