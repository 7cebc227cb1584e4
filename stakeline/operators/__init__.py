"""DataFrame transformations from raw rows to labels. They never read the system time or modify stored tables."""
