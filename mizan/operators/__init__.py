"""DataFrame-to-DataFrame operators over the canonical sales table."""
