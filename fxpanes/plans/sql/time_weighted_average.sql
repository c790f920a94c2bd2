-- GBP/USD 10/1 means, each quote weighted by the time it stood in the window.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, max({'bid': bid, 'ask': ask}) AS q FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
  GROUP BY venue, currency, us
), standing AS (
  SELECT venue, currency, us, q.bid AS bid, q.ask AS ask,
         coalesce(lead(us) OVER (PARTITION BY venue, currency ORDER BY us), 9000000000000000) AS until FROM quotes
), windows AS (
  SELECT DISTINCT venue, currency, (us - us % 60000000) - r.j * 60000000 AS ws, (us - us % 60000000) - r.j * 60000000 + 600000000 AS we
  FROM quotes, range(0, 10) AS r(j)
), parts AS (
  SELECT w.venue, w.currency, we, bid, ask, least(until, we) - greatest(us, ws) AS stood
  FROM windows w JOIN standing s ON w.venue = s.venue AND w.currency = s.currency AND s.us < we AND s.until > ws
)
SELECT venue, currency, sum(bid * stood) / sum(stood) AS avg_bid_value, sum(ask * stood) / sum(stood) AS avg_ask_value,
       make_timestamp(we - 1000) AS window_timestamp
FROM parts GROUP BY venue, currency, we
