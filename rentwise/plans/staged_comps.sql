-- Staged comparables: usable listing lines with bedrooms read from the displayed text.
SELECT
    Property || '_' || Unit AS comp_id,
    Property AS property,
    bed_count AS bed,
    CAST(round(Bath) AS BIGINT) AS bath,
    Sq_Ft AS sqft,
    Base_Price AS comp_price,
    Availability AS availability,
    Base_Price / Sq_Ft AS comp_price_per_sqft,
    coalesce(upper(Availability) IN ('AVAILABLE', 'VACANT'), false) AS is_available
FROM (
    SELECT *,
        CASE WHEN lower(trim(Bed)) = 'studio' THEN 0
             WHEN regexp_matches(lower(trim(Bed)), '^[0-9]+( beds?)?$')
                 THEN TRY_CAST(regexp_extract(lower(trim(Bed)), '^([0-9]+)', 1) AS BIGINT)
        END AS bed_count
    FROM competition
) AS c
WHERE Property IS NOT NULL AND Unit IS NOT NULL AND Bath IS NOT NULL
  AND Sq_Ft IS NOT NULL AND Sq_Ft > 0 AND Base_Price IS NOT NULL AND Base_Price > 0
  AND bed_count IS NOT NULL
