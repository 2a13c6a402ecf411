WITH p AS (
  SELECT path, string_split(path, '/') AS parts FROM store_listing WHERE ends_with(path, '.parquet')
),
q AS (
  SELECT path, parts[len(parts) - 4] AS ticker, parts[len(parts) - 3] AS exchange,
    parts[len(parts) - 2] AS y, parts[len(parts) - 1] AS m
  FROM p WHERE len(parts) >= 5
),
parsed AS (
  SELECT path, ticker, exchange, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM q WHERE regexp_full_match(y, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
)
SELECT path AS local_path, printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, year, month, ticker, exchange, year, month) AS archive_key, ticker, exchange, year, month
FROM parsed WHERE (2025 - year) * 12 + (1 - month) >= 0
