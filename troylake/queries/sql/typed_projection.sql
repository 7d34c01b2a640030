WITH trimmed AS (
    SELECT source_id, trim(date_text, ' ') AS day,
           [trim(cell, ' ') FOR cell IN [open_text, high_text, low_text, close_text, volume_text]]
               AS cells
    FROM text_quotes
)
SELECT source_id, try_cast(day AS DATE) AS quote_date,
       try_cast(cells[1] AS DOUBLE) AS open_price, try_cast(cells[2] AS DOUBLE) AS high_price,
       try_cast(cells[3] AS DOUBLE) AS low_price, try_cast(cells[4] AS DOUBLE) AS close_price,
       try_cast(cells[5] AS DOUBLE) AS volume
FROM trimmed
WHERE (day IS NULL OR strftime(quote_date, '%Y-%m-%d') = day AND length(day) = 10 AND day >= '0001')
  AND [cell FOR cell IN cells IF NOT regexp_full_match(
          cell, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?')] = []
