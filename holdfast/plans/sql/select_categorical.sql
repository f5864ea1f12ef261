SELECT snapshot_id, plan_code, market_code, contract_type, payment_method,
       cohort_start::VARCHAR AS cohort_start, handset_model, agent_note
FROM subscriber_snapshots
WHERE cancelled IN (0, 1)
