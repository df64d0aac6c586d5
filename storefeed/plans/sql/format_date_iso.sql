-- Each app row's Last Updated date with its yyyy-MM-dd text.
SELECT last_updated, strftime(last_updated, '%Y-%m-%d') AS iso
FROM app_listings
