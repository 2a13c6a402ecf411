SELECT ticker, exchange, year, month, printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, year, month, ticker, exchange, year, month) AS object_key, 'data/' || printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, year, month, ticker, exchange, year, month) AS local_path
FROM month_progress
