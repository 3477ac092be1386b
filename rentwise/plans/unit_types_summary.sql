-- Complete units by unit type; a missing or zero mean is reported as 0.
SELECT unit_type,
    count(*) AS total_units,
    count(*) FILTER (WHERE needs_pricing) AS units_needing_pricing,
    coalesce(nullif(avg(advertised_rent), 0), 0) AS avg_rent,
    coalesce(nullif(avg(rent_per_sqft), 0), 0) AS avg_rent_per_sqft
FROM ({unit_snapshot}) AS s
WHERE has_complete_data
GROUP BY unit_type
