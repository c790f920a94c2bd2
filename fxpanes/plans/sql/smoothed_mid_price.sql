-- Mean of all GBP/USD mid prices so far, weights halving with every ten minutes of age.
WITH quotes AS (
  SELECT venue, currency, epoch_us(ts) AS us, (bid + ask) / 2 AS mid FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND isfinite(bid) AND isfinite(ask)
), weighted AS (
  SELECT m.venue, m.currency, m.us, q.mid, pow(0.5, (m.us - q.us) / 600000000) AS weight
  FROM (SELECT DISTINCT venue, currency, us FROM quotes) m
  JOIN quotes q ON m.venue = q.venue AND m.currency = q.currency AND q.us <= m.us
)
SELECT venue, currency, make_timestamp(us) AS ts, sum(mid * weight) / sum(weight) AS smoothed_mid
FROM weighted GROUP BY venue, currency, us
