-- GBP/USD quotes gathered per series and 10/1 window.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), windowed AS (
  SELECT venue, currency, us, bid, ask,
         (us - us % 60000000) - r.j * 60000000 AS ws, (us - us % 60000000) - r.j * 60000000 + 600000000 AS we
  FROM (SELECT * FROM quotes WHERE upper(currency) = 'GBP/USD'), range(0, 10) AS r(j)
  WHERE (us - us % 60000000) - r.j * 60000000 + 600000000 > us
)
SELECT venue, currency, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, count(*) AS quote_count,
       list(struct_pack(bid := bid, ask := ask) ORDER BY bid ASC NULLS FIRST, ask ASC NULLS FIRST) AS quotes
FROM windowed GROUP BY venue, currency, ws, we
