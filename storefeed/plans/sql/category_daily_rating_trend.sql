-- Mean rating per category per Last Updated day; each rating as a 32-bit
-- float summed in 64 bits; rows without category, rating or date left out.
SELECT category, last_updated,
       SUM(CAST(CAST(rating AS FLOAT) AS DOUBLE)) / COUNT(rating) AS rating,
       COUNT(rating) AS n_ratings
FROM app_listings
WHERE category IS NOT NULL AND rating IS NOT NULL AND last_updated IS NOT NULL
GROUP BY category, last_updated
