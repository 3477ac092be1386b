-- Staged units: complete rent-roll lines normalised into unit rows (reference day 2026-09-01).
SELECT
    Unit AS unit_id,
    Property AS property,
    Bedroom AS bed,
    Bathrooms AS bath,
    Sqft AS sqft,
    Advertised_Rent AS advertised_rent,
    Market_Rent AS market_rent,
    CASE WHEN Status = 'Current' THEN 'OCCUPIED'
         WHEN starts_with(Status, 'Notice-') THEN 'NOTICE'
         ELSE 'VACANT' END AS status,
    strftime(Move_out, '%Y-%m-%d') AS move_out_date,
    strftime(Lease_To, '%Y-%m-%d') AS lease_end_date,
    CASE WHEN starts_with(Status, 'Vacant-') THEN true
         WHEN Status = 'Current' AND (Lease_To - DATE '2026-09-01') <= 60 THEN true
         ELSE false END AS needs_pricing,
    Advertised_Rent / Sqft AS rent_per_sqft,
    CAST(Lease_To - DATE '2026-09-01' AS INTEGER) AS days_to_lease_end
FROM rent_roll
WHERE Unit IS NOT NULL AND Property IS NOT NULL AND Bedroom IS NOT NULL
  AND Bathrooms IS NOT NULL AND Sqft IS NOT NULL AND Sqft > 0
