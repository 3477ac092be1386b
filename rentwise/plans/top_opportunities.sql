-- The twenty units furthest below their comparables by annual revenue opportunity.
WITH positioned AS (SELECT * FROM ({unit_market_position}) AS p WHERE potential_rent_increase > 0)
SELECT CAST(row_number() OVER (
        ORDER BY annual_revenue_opportunity DESC, property, unit_id, unit_type NULLS FIRST,
            status NULLS FIRST, pricing_urgency NULLS FIRST, days_to_lease_end NULLS FIRST,
            advertised_rent NULLS FIRST, our_rent_per_sqft NULLS FIRST,
            avg_comp_price NULLS FIRST, market_position NULLS FIRST,
            premium_discount_pct NULLS FIRST
    ) AS INTEGER) AS rank, *
FROM positioned
ORDER BY rank
LIMIT 20
