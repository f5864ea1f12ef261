SELECT snapshot_id, tenure_months, contract_type, monthly_charge, total_charges,
       payment_method, support_calls, paperless, cancelled
FROM subscriber_snapshots
