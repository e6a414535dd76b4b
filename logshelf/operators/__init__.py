"""DataFrame-to-DataFrame reports over log records, file listings and file changes."""
