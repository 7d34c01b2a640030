-- The rows of raw_quote_landing, with the prices still numbers.
WITH bars AS (
    SELECT source_id, generate_subscripts(bars, 1) AS row_no, unnest(bars) AS bar
    FROM quote_responses
    JOIN {successful_fetches} USING (source_id, fetched_at, attempt)
    JOIN feed_catalog USING (source_id)
    WHERE kind = 'quotes' AND attempt = 1
      AND feed_role IN ('dollar_index', 'equity_index', 'yield_10y', 'crude_oil')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source_id)
)
SELECT source_id, row_no, day::VARCHAR AS date_text,
       nullif(bar.open_price, 'NaN'), nullif(bar.high_price, 'NaN'), nullif(bar.low_price, 'NaN'),
       nullif(bar.close_price, 'NaN'), bar.volume::VARCHAR, nullif(bar.dividends, 'NaN'),
       nullif(bar.stock_splits, 'NaN'), nullif(bar.capital_gains, 'NaN')
FROM bars LEFT JOIN {readable_dates} dates ON dates.date_text = bar.date_text
