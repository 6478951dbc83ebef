"""Job-market analytics on Spark: from job-board responses to skill, pay and hiring reports."""

__version__ = "0.1.0"
