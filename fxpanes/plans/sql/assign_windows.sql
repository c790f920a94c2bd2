-- Every typed quote in each 10-minute window starting every 1 minutes that holds it.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
), windowed AS (
  SELECT venue, currency, us, bid, ask,
         (us - us % 60000000) - r.j * 60000000 AS ws, (us - us % 60000000) - r.j * 60000000 + 600000000 AS we
  FROM quotes, range(0, 10) AS r(j)
  WHERE (us - us % 60000000) - r.j * 60000000 + 600000000 > us
)
SELECT venue, currency, make_timestamp(us) AS ts, bid, ask, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end
FROM windowed
