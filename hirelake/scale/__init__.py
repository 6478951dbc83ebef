"""Skew-tolerant joins, rankings, percentiles and graph algorithms."""
