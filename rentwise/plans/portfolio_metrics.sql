-- Headline portfolio figures over all snapshot rows.
SELECT *,
    total_revenue_potential - current_annual_revenue AS revenue_optimization_potential
FROM (
    SELECT *,
        CASE WHEN total_units > 0 THEN occupied_units / total_units * 100 ELSE 0 END
            AS occupancy_rate,
        100 - CASE WHEN total_units > 0 THEN occupied_units / total_units * 100 ELSE 0 END
            AS vacancy_rate
    FROM (
        SELECT
            count(*) AS total_units,
            count(*) FILTER (WHERE status = 'VACANT') AS vacant_units,
            count(*) FILTER (WHERE status = 'OCCUPIED') AS occupied_units,
            count(*) FILTER (WHERE status = 'NOTICE') AS notice_units,
            count(*) FILTER (WHERE needs_pricing) AS units_needing_pricing,
            sum(annual_revenue_potential) AS total_revenue_potential,
            sum(CASE WHEN status = 'OCCUPIED' THEN advertised_rent * 12 ELSE 0 END)
                AS current_annual_revenue,
            avg(rent_per_sqft) AS avg_rent_per_sqft,
            avg(advertised_rent) FILTER (WHERE status = 'OCCUPIED') AS avg_occupied_rent,
            avg(advertised_rent) FILTER (WHERE status = 'VACANT') AS avg_vacant_rent
        FROM ({unit_snapshot}) AS s
    ) AS a
) AS b
