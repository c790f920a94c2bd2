-- GBP/USD venues by exact mean spread in every 10/1 window, beside the mean of all quotes.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
), windowed AS (
  SELECT venue, currency, bid, ask, us - us % 60000000 - r.j * 60000000 + 600000000 AS we
  FROM quotes, range(0, 10) AS r(j)
), units AS (
  SELECT venue, currency, we, count(*) AS n,
         sum(CAST(round(ask * 100000) AS BIGINT) - CAST(round(bid * 100000) AS BIGINT)) AS s
  FROM windowed GROUP BY venue, currency, we
), means AS (
  SELECT *, CAST(s AS DOUBLE) / (n * 100000.0) AS avg_spread FROM units
)
SELECT venue, currency, make_timestamp(we - 1000) AS window_timestamp, n AS quote_count, avg_spread,
       CAST(sum(s) OVER (PARTITION BY we) AS DOUBLE) / (sum(n) OVER (PARTITION BY we) * 100000.0) AS market_spread,
       rank() OVER (PARTITION BY we ORDER BY avg_spread) AS spread_rank
FROM means
