-- Highest bid and lowest ask over all venues' current GBP/USD quotes, at every change.
WITH quotes AS (
  SELECT upper(venue) AS venue, epoch_us(ts) AS us, max({'bid': bid, 'ask': ask}) AS q FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
  GROUP BY 1, 2
), current AS (
  SELECT venue, us, q.bid AS bid, q.ask AS ask,
         least(us + 60000000, coalesce(lead(us) OVER (PARTITION BY venue ORDER BY us), us + 60000000)) AS until FROM quotes
), moments AS (
  SELECT us AS moment FROM current UNION SELECT until FROM current
), best AS (
  SELECT moment, min({'p': -bid, 'v': venue}) AS b, min({'p': ask, 'v': venue}) AS a
  FROM moments LEFT JOIN current ON us <= moment AND moment < until GROUP BY moment
), marked AS (
  SELECT *, row_number() OVER (ORDER BY moment) = 1 OR b.p IS DISTINCT FROM lag(b.p) OVER (ORDER BY moment)
            OR a.p IS DISTINCT FROM lag(a.p) OVER (ORDER BY moment) AS changed
  FROM (SELECT moment, CASE WHEN b.v IS NOT NULL THEN b END AS b, CASE WHEN a.v IS NOT NULL THEN a END AS a FROM best)
)
SELECT make_timestamp(moment) AS ts, -b.p AS best_bid, b.v AS bid_venue, a.p AS best_ask, a.v AS ask_venue FROM marked WHERE changed
