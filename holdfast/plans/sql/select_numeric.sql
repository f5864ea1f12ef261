SELECT snapshot_id,
       tenure_months::DOUBLE AS tenure_months,
       monthly_charge::DOUBLE AS monthly_charge,
       if(isnan(total_charges), NULL, total_charges) AS total_charges,
       support_calls::DOUBLE AS support_calls,
       paperless::DOUBLE AS paperless,
       if(isnan(legacy_rating), NULL, legacy_rating) AS legacy_rating
FROM subscriber_snapshots
WHERE cancelled IN (0, 1)
