SELECT snapshot_id, customer_id, segment, credit_score, household_size
FROM subscriber_snapshots
LEFT JOIN customer_profiles USING (customer_id)
