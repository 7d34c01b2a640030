SELECT source_id, quote_date, close_price, volume,
       coalesce((close_price - min(close_price) OVER w)
                / nullif(max(close_price) OVER w - min(close_price) OVER w, 0), 0.5)
           AS scaled_close,
       coalesce((volume::HUGEINT - min(volume) OVER w)
                / nullif(max(volume::HUGEINT) OVER w - min(volume) OVER w, 0), 0.5) AS scaled_volume
FROM daily_quotes
WINDOW w AS (PARTITION BY source_id)
