-- One bar per hour: the hourly bar, or else one built from quotes.
-- uses: clean_bars
WITH kept AS (
SELECT * FROM clean_bars QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)),
built AS (
SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) AS n_bars,
       arg_min(close_price, ts) AS open_price, max(close_price) AS high_price,
       min(close_price) AS low_price, arg_max(close_price, ts) AS close_price,
       coalesce(sum(volume), 0) AS volume
FROM kept
GROUP BY symbol, hour_start)
SELECT b.symbol, b.hour_start AS ts,
       if(k.seq IS NULL, b.open_price, k.open_price) AS open_price,
       if(k.seq IS NULL, b.high_price, k.high_price) AS high_price,
       if(k.seq IS NULL, b.low_price, k.low_price) AS low_price,
       if(k.seq IS NULL, b.close_price, k.close_price) AS close_price,
       if(k.seq IS NULL, b.volume, k.volume) AS volume,
       b.n_bars, k.seq IS NULL AS from_quotes
FROM built AS b LEFT JOIN kept AS k ON k.symbol = b.symbol AND k.ts = b.hour_start
