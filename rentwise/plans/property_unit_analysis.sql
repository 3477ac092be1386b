-- Units of one property against listings of their bedroom text within 30 % of their rent.
WITH units AS (
    SELECT *,
        CASE WHEN bed = 0 THEN 'Studio' WHEN bed = 1 THEN '1 Bed' WHEN bed = 2 THEN '2 Beds'
             WHEN bed = 3 THEN '3 Beds' WHEN bed >= 4 THEN '4 Beds' ELSE '1 Bed' END AS bed_text,
        row_number() OVER () AS line
    FROM ({unit_snapshot}) AS s
    WHERE property = 'Quillmere Commons'
), market AS (
    SELECT u.line,
        count(c.Property) AS comparable_count,
        avg(c.Base_Price) AS avg_comp_rent,
        min(c.Base_Price) AS min_comp_rent,
        max(c.Base_Price) AS max_comp_rent,
        count(*) FILTER (WHERE contains(c.Availability, 'Available')) AS available_comps
    FROM units AS u
    JOIN competition AS c
      ON c.Bed = u.bed_text AND c.Base_Price > 0 AND c.Sq_Ft > 0
     AND c.Base_Price BETWEEN u.advertised_rent * 0.7::DOUBLE AND u.advertised_rent * 1.3::DOUBLE
    GROUP BY u.line
)
SELECT u.unit_id, u.unit_type, u.bed, u.bath, u.sqft, u.status, u.advertised_rent,
    u.rent_per_sqft, u.needs_pricing, u.pricing_urgency, u.annual_revenue_potential,
    u.move_out_date, u.lease_end_date, u.days_to_lease_end,
    coalesce(m.comparable_count, 0) AS comparable_count,
    m.avg_comp_rent, m.min_comp_rent, m.max_comp_rent,
    0.85 AS avg_similarity_score,
    coalesce(m.available_comps, 0) AS available_comps,
    CASE WHEN m.avg_comp_rent > 0
         THEN round((u.advertised_rent - m.avg_comp_rent) / m.avg_comp_rent * 100, 1) END
        AS rent_premium_pct,
    CASE WHEN m.avg_comp_rent > u.advertised_rent
         THEN round(m.avg_comp_rent - u.advertised_rent, 0) ELSE 0 END AS potential_rent_increase,
    CASE WHEN m.avg_comp_rent > u.advertised_rent
         THEN round((m.avg_comp_rent - u.advertised_rent) * 12, 0) ELSE 0 END AS annual_opportunity,
    CASE WHEN m.avg_comp_rent IS NULL THEN 'NO_DATA'
         WHEN u.advertised_rent > m.avg_comp_rent * 1.05 THEN 'ABOVE_MARKET'
         WHEN u.advertised_rent < m.avg_comp_rent * 0.95 THEN 'BELOW_MARKET'
         ELSE 'AT_MARKET' END AS market_position
FROM units AS u LEFT JOIN market AS m ON m.line = u.line
