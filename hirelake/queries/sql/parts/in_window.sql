{{utc_day: posted_at}} >= DATE '2026-03-31' - window_days
