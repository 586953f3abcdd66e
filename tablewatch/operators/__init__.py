"""DataFrame operators. Key, timestamp and tracked columns are parameters, so they work with any keyed table."""
