WITH a AS (SELECT DISTINCT ticker, exchange, year, month, attempt_no, success, error, attempted_at
      FROM upload_attempts),
last AS (
  SELECT ticker, exchange, year, month, count(*) OVER (PARTITION BY ticker, exchange, year, month) AS n,
    attempt_no, success, error, attempted_at
  FROM a
  QUALIFY row_number() OVER (PARTITION BY ticker, exchange, year, month
                             ORDER BY attempted_at DESC, attempt_no DESC) = 1
)
SELECT count_if(success) AS archived, count_if(NOT success) AS failed,
  coalesce(string_agg(CASE WHEN NOT success THEN 'data/' || printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, year, month, ticker, exchange, year, month) || ': ' || coalesce(error, 'Unknown error') END,
                      '; ' ORDER BY CASE WHEN NOT success THEN 'data/' || printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, year, month, ticker, exchange, year, month) || ': ' || coalesce(error, 'Unknown error') END), '') AS failures
FROM last
