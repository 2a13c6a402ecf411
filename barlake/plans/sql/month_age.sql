SELECT ticker, exchange, year, month, CAST((2025 - year) * 12 + (1 - month) AS INTEGER) AS age_months
FROM month_progress
