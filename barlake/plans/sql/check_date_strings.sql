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
)
SELECT text, is_valid, value FROM dates
