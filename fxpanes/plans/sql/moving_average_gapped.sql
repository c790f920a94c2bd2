-- GBP/USD moving average over 2-minute windows every 5 minutes.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), windowed AS (
  SELECT venue, currency, us, bid, ask,
         (us - us % 300000000) - r.j * 300000000 AS ws, (us - us % 300000000) - r.j * 300000000 + 120000000 AS we
  FROM (SELECT * FROM quotes WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL), range(0, 1) AS r(j)
  WHERE (us - us % 300000000) - r.j * 300000000 + 120000000 > us
)
SELECT venue, currency, avg(bid) AS avg_bid_value, avg(ask) AS avg_ask_value, make_timestamp(we - 1000) AS window_timestamp
FROM windowed GROUP BY venue, currency, we
