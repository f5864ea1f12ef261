SELECT snapshot_id, plan_code, market_code, plan_family, coverage_pct
FROM subscriber_snapshots
LEFT JOIN plan_markets USING (plan_code, market_code)
