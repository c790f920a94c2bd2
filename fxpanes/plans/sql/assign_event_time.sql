-- Landed lines with their quote time (UTC, milliseconds); lines without one are dropped.
WITH fields AS (
  SELECT path, value, string_split(value, ',') AS f FROM quote_lines
), typed AS (
  SELECT path, value, f[1] AS venue, f[2] AS currency,
         CASE WHEN regexp_full_match(f[3], '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN epoch_us(date_trunc('millisecond', try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%f'))) END AS us,
         CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Nn][Aa][Nn]') THEN try_cast(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ask
  FROM fields
)
SELECT value, make_timestamp(us) AS ts FROM typed WHERE us IS NOT NULL
