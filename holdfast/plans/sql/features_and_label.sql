SELECT * EXCLUDE (customer_id, observed_at, outcome)
FROM subscriber_snapshots
WHERE cancelled IN (0, 1)
