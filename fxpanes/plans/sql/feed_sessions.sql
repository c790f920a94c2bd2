-- Each venue's quotes in bursts that end with a pause of ten minutes or more.
WITH marked AS (
  SELECT upper(venue) AS venue, ts,
         coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY upper(venue) ORDER BY ts) >= 600000000, true) AS opens
  FROM fx_quotes
), numbered AS (
  SELECT venue, ts, sum(opens::INT) OVER (PARTITION BY venue ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT venue, min(ts) AS session_start, max(ts) AS session_end, count(*) AS quote_count FROM numbered GROUP BY venue, session
