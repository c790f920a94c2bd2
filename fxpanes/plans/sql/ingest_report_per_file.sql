-- Per landed file: lines read and how many fall in each class.
WITH fields AS (
  SELECT path, value, string_split(value, ',') AS f FROM quote_lines
), typed AS (
  SELECT path, value, f[1] AS venue, f[2] AS currency,
         CASE WHEN regexp_full_match(f[3], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN epoch_us(date_trunc('millisecond', try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%f'))) END AS us,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask
  FROM fields
), classed AS (
  SELECT path, CASE WHEN us IS NULL THEN 'bad_time'
              WHEN upper(currency) <> 'GBP/USD' THEN 'other_pair'
              WHEN bid IS NULL OR ask IS NULL THEN 'bad_price'
              ELSE 'kept' END AS c FROM typed
)
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE c = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE c = 'other_pair') AS other_pair,
       count(*) FILTER (WHERE c = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE c = 'kept') AS kept
FROM classed GROUP BY path
