WITH newest AS (
    SELECT source_id,
           max((quote_date, ingested_at, open_price))
               FILTER (quote_date IS NOT NULL AND open_price IS NOT NULL) AS opened,
           max((quote_date, ingested_at, close_price))
               FILTER (quote_date IS NOT NULL AND close_price IS NOT NULL) AS closed,
           max((quote_date, ingested_at, volume))
               FILTER (quote_date IS NOT NULL AND volume IS NOT NULL) AS traded
    FROM daily_quotes
    GROUP BY source_id
)
SELECT source_id, coalesce(opened[3], 0) AS latest_open, opened[1] AS open_date,
       coalesce(closed[3], 0) AS latest_close, closed[1] AS close_date,
       coalesce(traded[3], 0) AS latest_volume, traded[1] AS volume_date
FROM newest
