-- Mean rating per exact category text over the app table; each rating as a
-- 32-bit float, summed in 64 bits; unrated categories give no row.
SELECT category,
       SUM(CAST(CAST(rating AS FLOAT) AS DOUBLE)) / COUNT(rating) AS rating,
       COUNT(rating) AS n_ratings
FROM app_listings
WHERE category IS NOT NULL AND rating IS NOT NULL
GROUP BY category
