"""DataFrame-to-DataFrame transformations that never read the system clock or modify a table."""
