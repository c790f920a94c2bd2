-- Hourly exact GBP/USD means with their window folder name.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), kept AS (
  SELECT * FROM quotes WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
), windowed AS (
  SELECT venue, currency, bid, ask, us - us % 3600000000 AS ws, us - us % 3600000000 + 3600000000 AS we FROM kept
)
SELECT 'win=' || strftime(make_timestamp(ws), '%Y%m%dT%H%M') || '-' || strftime(make_timestamp(we), '%Y%m%dT%H%M') AS window_dir,
       venue, currency, CAST(sum(CAST(round(bid * 100000) AS BIGINT)) AS DOUBLE) / (count(*) * 100000.0) AS avg_bid_value, CAST(sum(CAST(round(ask * 100000) AS BIGINT)) AS DOUBLE) / (count(*) * 100000.0) AS avg_ask_value, make_timestamp(we - 1000) AS window_timestamp
FROM windowed GROUP BY venue, currency, ws, we
