-- The provider's usable hourly bars.
-- uses: normalize_feed
SELECT * EXCLUDE (daily)
FROM normalize_feed
WHERE ts IS NOT NULL AND NOT daily AND close_price IS NOT NULL
