SELECT snapshot_id, billed_at, amount_due, days_overdue, dunning_stage
FROM subscriber_snapshots s
ASOF LEFT JOIN billing_features b ON b.customer_id = s.customer_id AND b.billed_at <= s.observed_at
