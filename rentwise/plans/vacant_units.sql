-- Repricing work queue: units needing pricing with complete data, most urgent first, numbered.
SELECT CAST(row_number() OVER (
        ORDER BY CASE pricing_urgency WHEN 'IMMEDIATE' THEN 0 WHEN 'HIGH' THEN 1
                                      WHEN 'MEDIUM' THEN 2 ELSE 3 END,
            property NULLS FIRST, unit_id NULLS FIRST, bed NULLS FIRST, bath NULLS FIRST,
            sqft NULLS FIRST, advertised_rent NULLS FIRST, market_rent NULLS FIRST,
            status NULLS FIRST, move_out_date NULLS FIRST, lease_end_date NULLS FIRST,
            needs_pricing NULLS FIRST, rent_per_sqft NULLS FIRST, days_to_lease_end NULLS FIRST,
            rent_premium_pct NULLS FIRST, unit_type NULLS FIRST, size_category NULLS FIRST,
            annual_revenue_potential NULLS FIRST, rent_intensity NULLS FIRST
    ) AS BIGINT) AS position,
    unit_id, property, bed, bath, sqft, status, advertised_rent, market_rent, rent_per_sqft,
    pricing_urgency, unit_type, size_category
FROM ({unit_snapshot}) AS s
WHERE needs_pricing AND has_complete_data
