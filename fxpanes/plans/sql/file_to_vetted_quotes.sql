-- Landed lines read as different quotes, without those over 5% off their pair's median price of the UTC day.
WITH fields AS (
  SELECT string_split(value, ',') AS f FROM quote_lines
), typed AS (
  SELECT f[1] AS venue, f[2] AS currency,
         CASE WHEN regexp_full_match(f[3], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN epoch_us(date_trunc('millisecond', try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%f'))) END AS us,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask
  FROM fields
), quotes AS (
  SELECT DISTINCT venue, currency, make_timestamp(us) AS ts, bid, ask FROM typed
  WHERE us IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
), beside_market AS (
  SELECT *, median(bid) OVER market AS median_bid, median(ask) OVER market AS median_ask FROM quotes
  WINDOW market AS (PARTITION BY upper(currency), CAST(ts AS DATE))
)
SELECT venue, currency, ts, bid, ask FROM beside_market
WHERE abs(bid - median_bid) <= 0.05 * median_bid AND abs(ask - median_ask) <= 0.05 * median_ask
