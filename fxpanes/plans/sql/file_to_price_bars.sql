-- Landed lines to 10-minute bars per venue and pair, quotes without two numbers removed.
WITH fields AS (
  SELECT path, value, string_split(value, ',') AS f FROM quote_lines
), typed AS (
  SELECT path, value, f[1] AS venue, f[2] AS currency,
         CASE WHEN regexp_full_match(f[3], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN epoch_us(date_trunc('millisecond', try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%f'))) END AS us,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask
  FROM fields
), kept AS (
  SELECT *, us - us % 600000000 AS bar,
         row_number() OVER (PARTITION BY venue, currency, us - us % 600000000 ORDER BY us, bid, ask) AS place,
         count(*) OVER (PARTITION BY venue, currency, us - us % 600000000) AS n
  FROM typed WHERE us IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
)
SELECT venue, currency, make_timestamp(bar) AS bar_start,
       max(bid) FILTER (place = 1) AS open_bid, max(bid) AS high_bid, min(bid) AS low_bid, max(bid) FILTER (place = n) AS close_bid,
       max(ask) FILTER (place = 1) AS open_ask, max(ask) AS high_ask, min(ask) AS low_ask, max(ask) FILTER (place = n) AS close_ask,
       count(*) AS quote_count
FROM kept GROUP BY venue, currency, bar
