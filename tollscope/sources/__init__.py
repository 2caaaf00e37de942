"""Readers and writers. Paths may point to any file system that Spark can access."""
