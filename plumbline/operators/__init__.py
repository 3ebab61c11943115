"""DataFrame-to-DataFrame analytics, independent of the storage layer."""
