-- GBP/USD 10/1 moving average loaded into a table.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), windowed AS (
  SELECT venue, currency, us, bid, ask,
         (us - us % 60000000) - r.j * 60000000 AS ws, (us - us % 60000000) - r.j * 60000000 + 600000000 AS we
  FROM (SELECT * FROM quotes WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL), range(0, 10) AS r(j)
  WHERE (us - us % 60000000) - r.j * 60000000 + 600000000 > us
)
SELECT venue, currency, avg(bid) AS avg_bid_value, avg(ask) AS avg_ask_value, make_timestamp(we - 1000) AS window_timestamp
FROM windowed GROUP BY venue, currency, we
