-- Runs of 10/1 windows that a GBP/USD series misses between two windows it has.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, bid, ask FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL
), windowed AS (
  SELECT venue, currency, bid, ask, us - us % 60000000 - r.j * 60000000 + 600000000 AS we
  FROM quotes, range(0, 10) AS r(j)
), present AS (
  SELECT DISTINCT venue, currency, we FROM windowed
), followed AS (
  SELECT *, lead(we) OVER (PARTITION BY venue, currency ORDER BY we) AS later FROM present
)
SELECT venue, currency, make_timestamp(we + 60000000 - 1000) AS first_missing,
       make_timestamp(later - 60000000 - 1000) AS last_missing, (later - we) // 60000000 - 1 AS missing_windows
FROM followed WHERE later > we + 60000000
