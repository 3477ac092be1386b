-- Unit types of one property against listings of matching bedroom text near their mean rent.
WITH types AS (
    SELECT unit_type,
        count(*) AS unit_count,
        round(avg(advertised_rent), 0) AS avg_our_rent,
        round(avg(rent_per_sqft), 2) AS avg_our_rent_per_sqft,
        count(*) FILTER (WHERE status = 'VACANT') AS vacant_units,
        count(*) FILTER (WHERE needs_pricing) AS units_needing_pricing,
        sum(annual_revenue_potential) AS revenue_potential,
        CASE unit_type WHEN 'STUDIO' THEN 'Studio' WHEN '1BR' THEN '1 Bed' WHEN '2BR' THEN '2 Beds'
             WHEN '3BR' THEN '3 Beds' WHEN '4BR+' THEN '4 Beds' ELSE '1 Bed' END AS bed_text
    FROM ({unit_snapshot}) AS s
    WHERE property = 'Quillmere Commons'
    GROUP BY unit_type
), market AS (
    SELECT t.unit_type, count(*) AS comp_count,
        round(avg(c.Base_Price), 0) AS avg_market_rent,
        round(avg(c.Base_Price / c.Sq_Ft), 2) AS avg_market_rent_per_sqft
    FROM types AS t JOIN competition AS c
      ON c.Bed = t.bed_text AND c.Base_Price > 0 AND c.Sq_Ft > 0
     AND c.Base_Price BETWEEN t.avg_our_rent * 0.7::DOUBLE AND t.avg_our_rent * 1.3::DOUBLE
    GROUP BY t.unit_type
)
SELECT t.unit_type, t.unit_count, t.avg_our_rent, t.avg_our_rent_per_sqft, t.vacant_units,
    t.units_needing_pricing, t.revenue_potential,
    coalesce(m.comp_count, 0) AS comp_count,
    m.avg_market_rent, m.avg_market_rent_per_sqft,
    round((t.avg_our_rent - m.avg_market_rent) / m.avg_market_rent * 100, 1)
        AS avg_premium_discount_pct,
    coalesce(m.comp_count, 0) > 0 AS market_available
FROM types AS t LEFT JOIN market AS m ON m.unit_type = t.unit_type
