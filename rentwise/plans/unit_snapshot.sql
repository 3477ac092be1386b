-- Unit snapshot: staged units plus derived pricing features (run at 2026-09-01 02:00 UTC).
SELECT u.*,
    CASE WHEN market_rent > 0 THEN (advertised_rent - market_rent) / market_rent * 100 END
        AS rent_premium_pct,
    CASE WHEN status = 'VACANT' THEN 'IMMEDIATE'
         WHEN days_to_lease_end <= 30 THEN 'HIGH'
         WHEN days_to_lease_end <= 60 THEN 'MEDIUM'
         ELSE 'LOW' END AS pricing_urgency,
    CASE WHEN bed = 0 THEN 'STUDIO' WHEN bed = 1 THEN '1BR' WHEN bed = 2 THEN '2BR'
         WHEN bed = 3 THEN '3BR' WHEN bed >= 4 THEN '4BR+' ELSE 'UNKNOWN' END AS unit_type,
    CASE WHEN sqft < 500 THEN 'MICRO' WHEN sqft < 750 THEN 'SMALL'
         WHEN sqft < 1000 THEN 'MEDIUM' WHEN sqft < 1500 THEN 'LARGE' ELSE 'XLARGE' END
        AS size_category,
    advertised_rent * 12 AS annual_revenue_potential,
    CASE WHEN rent_per_sqft IS NULL THEN NULL WHEN rent_per_sqft < 1.5 THEN 'LOW'
         WHEN rent_per_sqft < 2.5 THEN 'MEDIUM' ELSE 'HIGH' END AS rent_intensity,
    (advertised_rent IS NOT NULL AND sqft IS NOT NULL AND bed IS NOT NULL) AS has_complete_data,
    TIMESTAMPTZ '2026-09-01 02:00:00+00' AS snapshot_timestamp
FROM ({staged_units}) AS u
