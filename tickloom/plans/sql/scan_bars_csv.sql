-- The bars of the CSV files, each read by its own header.
WITH lines AS (
SELECT regexp_extract(file_name, '^(.+)_1h\.csv$', 1) AS symbol, line_no,
       list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda cell: regexp_replace(cell, '^"(.*)"$', '\1')) AS cells
FROM csv_lines),
headers AS (SELECT symbol, cells AS header FROM lines WHERE line_no = 1),
named AS (
SELECT symbol,
       cells[coalesce(list_position(header, 'Datetime'), list_position(header, 'Date'))] AS stamp,
       cells[list_position(header, 'Open')] AS open_price,
       cells[list_position(header, 'High')] AS high_price,
       cells[list_position(header, 'Low')] AS low_price,
       cells[list_position(header, 'Close')] AS close_price,
       cells[list_position(header, 'Volume')] AS volume
FROM lines JOIN headers USING (symbol)
WHERE line_no > 1 AND symbol != ''),
typed AS (
SELECT symbol,
       CASE WHEN regexp_full_match(trim(stamp, ' '),
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(trim(stamp, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
       END AS ts,
       list_transform(
           [open_price, high_price, low_price, close_price, volume],
           lambda cell: CASE
               WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(cell AS DOUBLE))
               THEN try_cast(cell AS DOUBLE) END) AS numbers
FROM named)
SELECT symbol, ts,
       numbers[1] AS open_price,
       numbers[2] AS high_price,
       numbers[3] AS low_price,
       numbers[4] AS close_price,
       numbers[5] AS volume
FROM typed
WHERE ts IS NOT NULL AND numbers[4] IS NOT NULL
