-- The raw history with typed cells.
WITH cells AS (
SELECT seq, symbol,
       CASE WHEN regexp_full_match(trim(bar_time, ' '),
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(trim(bar_time, ' '), '(Z|[+-]\d\d:\d\d)$', '')
                          AS TIMESTAMP)
       END AS ts,
       list_transform(
           [open_price, high_price, low_price, close_price, volume],
           lambda cell: CASE
               WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(cell AS DOUBLE))
               THEN try_cast(cell AS DOUBLE) END) AS numbers
FROM price_bars)
SELECT seq, symbol, ts,
       numbers[1] AS open_price,
       numbers[2] AS high_price,
       numbers[3] AS low_price,
       numbers[4] AS close_price,
       numbers[5] AS volume
FROM cells
