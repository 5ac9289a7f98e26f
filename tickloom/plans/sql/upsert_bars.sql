-- One bar per symbol and time: the feed's if it has one, then the latest arrival.
-- uses: clean_bars, fresh_bars
SELECT symbol, ts, origin, seq, open_price, high_price, low_price, close_price, volume
FROM (SELECT 'feed' AS origin, * FROM fresh_bars
      UNION ALL BY NAME
      SELECT 'stored' AS origin, * FROM clean_bars)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY origin, seq DESC) = 1
