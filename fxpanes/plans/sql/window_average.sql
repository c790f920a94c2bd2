-- Mean bid, ask and count per series and 10/1 window for every pair.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), windowed AS (
  SELECT venue, currency, us, bid, ask,
         (us - us % 60000000) - r.j * 60000000 AS ws, (us - us % 60000000) - r.j * 60000000 + 600000000 AS we
  FROM (SELECT * FROM quotes WHERE bid IS NOT NULL AND ask IS NOT NULL), range(0, 10) AS r(j)
  WHERE (us - us % 60000000) - r.j * 60000000 + 600000000 > us
)
SELECT venue, currency, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, count(*) AS quote_count, avg(bid) AS avg_bid_value, avg(ask) AS avg_ask_value
FROM windowed GROUP BY venue, currency, ws, we
