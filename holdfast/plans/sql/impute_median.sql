WITH learned AS (
    SELECT median(tenure_months::DOUBLE) AS tenure_months_fill,
           median(monthly_charge::DOUBLE) AS monthly_charge_fill,
           median(if(isnan(total_charges), NULL, total_charges)) AS total_charges_fill,
           median(support_calls::DOUBLE) AS support_calls_fill,
           median(paperless::DOUBLE) AS paperless_fill,
           median(if(isnan(legacy_rating), NULL, legacy_rating)) AS legacy_rating_fill
    FROM subscriber_snapshots
    WHERE cancelled IN (0, 1)
)
SELECT request_id,
       if(tenure_months_fill IS NULL, NULL, coalesce(tenure_months::DOUBLE, tenure_months_fill)) AS tenure_months,
       if(monthly_charge_fill IS NULL, NULL, coalesce(monthly_charge::DOUBLE, monthly_charge_fill)) AS monthly_charge,
       if(total_charges_fill IS NULL, NULL, coalesce(if(isnan(total_charges), NULL, total_charges), total_charges_fill)) AS total_charges,
       if(support_calls_fill IS NULL, NULL, coalesce(support_calls::DOUBLE, support_calls_fill)) AS support_calls,
       if(paperless_fill IS NULL, NULL, coalesce(paperless::DOUBLE, paperless_fill)) AS paperless,
       if(legacy_rating_fill IS NULL, NULL, coalesce(if(isnan(legacy_rating), NULL, legacy_rating), legacy_rating_fill)) AS legacy_rating
FROM (SELECT DISTINCT * FROM scoring_requests), learned
