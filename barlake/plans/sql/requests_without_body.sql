WITH texts AS (
  SELECT DISTINCT t AS text FROM (
    SELECT start_date AS t FROM bar_requests UNION ALL
    SELECT end_date FROM bar_requests UNION ALL
    SELECT specific_date FROM bar_requests) WHERE t IS NOT NULL
),
parts AS (
  SELECT text,
    regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS shaped
  FROM texts
),
nums AS (
  SELECT text, shaped,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 1) AS INTEGER) END AS y,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 2) AS INTEGER) END AS m,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 3) AS INTEGER) END AS d
  FROM parts
),
judged AS (
  SELECT text,
    coalesce(shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
      AND d <= CASE WHEN m BETWEEN 1 AND 12 AND y >= 1 THEN day(last_day(make_date(y, CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1))) END, false) AS is_valid,
    y, m, d
  FROM nums
),
dates AS (
  SELECT text, is_valid, CASE WHEN is_valid THEN make_date(y, m, d) END AS value FROM judged
),
req AS (
  SELECT r.*,
    coalesce(r.specific_date, '') <> '' AS has_sp,
    coalesce(r.start_date, '') <> '' AS has_s,
    coalesce(r.end_date, '') <> '' AS has_e,
    sp.is_valid AS sp_ok, s.is_valid AS s_ok, e.is_valid AS e_ok,
    sp.value AS sp_v, s.value AS s_v, e.value AS e_v
  FROM bar_requests r
  LEFT JOIN dates sp ON sp.text = r.specific_date
  LEFT JOIN dates s ON s.text = r.start_date
  LEFT JOIN dates e ON e.text = r.end_date
),
checked AS (
  SELECT *,
    CASE
      WHEN coalesce(ticker, '') = '' THEN 'Ticker symbol is required'
      WHEN has_sp AND NOT sp_ok THEN 'Invalid date format: ' || specific_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_s AND NOT s_ok THEN 'Invalid date format: ' || start_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_e AND NOT e_ok THEN 'Invalid date format: ' || end_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_s AND has_e AND s_v > e_v THEN 'Start date must be before or equal to end date'
    END AS error
  FROM req
)
SELECT request_id, ticker, exchange FROM checked
WHERE error IS NULL AND request_id NOT IN (SELECT request_id FROM landed_bodies)
