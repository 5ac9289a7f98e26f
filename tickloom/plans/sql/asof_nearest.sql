-- Each other symbol's bars with the anchor bar nearest in time.
-- uses: clean_bars, anchor_volatility
WITH candidates AS (
SELECT * FROM anchor_volatility QUALIFY seq = max(seq) OVER (PARTITION BY ts)),
matched AS (
SELECT b.seq, b.symbol, b.ts,
       if(later.ts IS NULL
          OR epoch_us(b.ts) - epoch_us(earlier.ts) <= epoch_us(later.ts) - epoch_us(b.ts),
          earlier.ts, later.ts) AS anchor_ts
FROM clean_bars AS b
ASOF LEFT JOIN candidates AS earlier ON b.ts >= earlier.ts
ASOF LEFT JOIN candidates AS later ON b.ts <= later.ts
WHERE b.symbol != 'BTC')
SELECT m.*, c.anchor_vol_1, c.anchor_vol_3
FROM matched AS m LEFT JOIN candidates AS c ON c.ts = m.anchor_ts
