SELECT DISTINCT * FROM raw_postings
