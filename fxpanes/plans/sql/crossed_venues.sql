-- GBP/USD bids above the ask of another venue at most a second away.
WITH quotes AS (
  SELECT DISTINCT upper(venue) AS venue, epoch_us(ts) AS us, bid, ask FROM fx_quotes
  WHERE upper(currency) = 'GBP/USD' AND bid IS NOT NULL AND ask IS NOT NULL AND NOT isnan(bid) AND NOT isnan(ask)
), pairs AS (
  SELECT b.venue, b.us, b.bid, min({'ask': a.ask, 'venue': a.venue}) AS lowest
  FROM quotes b JOIN quotes a ON a.us BETWEEN b.us - 1000000 AND b.us + 1000000 AND a.venue <> b.venue AND a.ask < b.bid
  GROUP BY b.venue, b.us, b.bid
)
SELECT venue, make_timestamp(us) AS ts, bid, lowest.ask AS lowest_ask, lowest.venue AS ask_venue FROM pairs
