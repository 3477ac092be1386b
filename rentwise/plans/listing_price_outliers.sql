-- Competitor listings priced over 3 times, or under a third of, the median of like homes.
WITH comps AS (
    SELECT * FROM ({staged_comps}) AS s
), homes AS (
    SELECT DISTINCT bed, bath, sqft FROM comps
), typical AS (
    SELECT h.bed, h.bath, h.sqft, count(*) AS like_homes, median(c.comp_price) AS typical_price
    FROM homes h JOIN comps c ON c.bed = h.bed AND c.bath = h.bath AND abs(c.sqft - h.sqft) / h.sqft <= 0.15::DOUBLE
    GROUP BY ALL
)
SELECT comp_id, c.bed, c.bath, c.sqft, comp_price, like_homes, typical_price, comp_price / typical_price AS ratio
FROM comps c JOIN typical t ON c.bed = t.bed AND c.bath = t.bath AND c.sqft = t.sqft
WHERE comp_price > 3 * typical_price OR comp_price < typical_price / 3
