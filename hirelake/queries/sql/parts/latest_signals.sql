SELECT * FROM company_signals
QUALIFY period = max(period) OVER (PARTITION BY company_id, window_days)
