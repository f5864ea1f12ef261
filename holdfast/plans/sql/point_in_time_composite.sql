SELECT snapshot_id, valid_from, list_price, promo_name
FROM subscriber_snapshots s
ASOF LEFT JOIN tariff_history t
    ON t.plan_code = s.plan_code AND t.market_code = s.market_code AND t.valid_from <= s.observed_at
