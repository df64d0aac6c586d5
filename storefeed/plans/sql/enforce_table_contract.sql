-- App rows as they stand, in the declared column order.
SELECT app, category, rating, reviews, size, installs, type, price, content_rating,
       genres, last_updated, current_ver, android_ver
FROM app_listings
