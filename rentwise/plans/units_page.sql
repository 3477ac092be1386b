-- First page (50 rows) of complete units in application order, with paging totals.
WITH candidates AS (
    SELECT * FROM ({unit_snapshot}) AS s WHERE has_complete_data
), numbered AS (
    SELECT CAST(row_number() OVER (
            ORDER BY needs_pricing DESC, pricing_urgency DESC, property NULLS FIRST,
                unit_id NULLS FIRST, bed NULLS FIRST, bath NULLS FIRST, sqft NULLS FIRST,
                status NULLS FIRST, advertised_rent NULLS FIRST, market_rent NULLS FIRST,
                rent_per_sqft NULLS FIRST, move_out_date NULLS FIRST, lease_end_date NULLS FIRST,
                days_to_lease_end NULLS FIRST, rent_premium_pct NULLS FIRST, unit_type NULLS FIRST,
                size_category NULLS FIRST, annual_revenue_potential NULLS FIRST
        ) AS BIGINT) AS position, *
    FROM candidates
)
SELECT position, unit_id, property, bed, bath, sqft, status, advertised_rent, market_rent,
    rent_per_sqft, move_out_date, lease_end_date, days_to_lease_end, needs_pricing,
    rent_premium_pct, pricing_urgency, unit_type, size_category, annual_revenue_potential,
    has_complete_data,
    (SELECT count(*) FROM candidates) AS total_count,
    50 < (SELECT count(*) FROM candidates) AS has_next,
    CAST(ceil((SELECT count(*) FROM candidates) / 50) AS BIGINT) AS page_count
FROM numbered
WHERE position <= 50
