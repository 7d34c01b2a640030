-- The bars of every successful fetch, in the shape of the landed table.
WITH bars AS (
    SELECT source_id, fetched_at, is_latest, unnest(bars) AS bar
    FROM quote_responses JOIN {successful_fetches} USING (source_id, fetched_at, attempt)
    WHERE kind = 'quotes'
)
SELECT source_id, day AS quote_date,
       nullif(bar.open_price, 'NaN') AS open_price, nullif(bar.high_price, 'NaN') AS high_price,
       nullif(bar.low_price, 'NaN') AS low_price, nullif(bar.close_price, 'NaN') AS close_price,
       bar.volume AS volume, nullif(bar.dividends, 'NaN') AS dividends,
       nullif(bar.stock_splits, 'NaN') AS stock_splits,
       nullif(bar.capital_gains, 'NaN') AS capital_gains, fetched_at AS ingested_at, is_latest
FROM bars LEFT JOIN {readable_dates} dates ON dates.date_text = bar.date_text
