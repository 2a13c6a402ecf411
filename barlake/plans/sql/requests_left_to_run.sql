SELECT r.request_id, r.ticker, r.exchange,
  EXISTS (SELECT 1 FROM landed_bodies l WHERE l.request_id = r.request_id) AS has_body
FROM bar_requests r
WHERE NOT EXISTS (SELECT 1 FROM collection_runs c
                  WHERE c.request_id = r.request_id AND c.status IN ('completed', 'failed'))
