SELECT request_id, count(*) AS landings, count(DISTINCT body) AS distinct_bodies,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_bodies GROUP BY request_id HAVING count(*) >= 2
