-- Typed quotes whose pair is GBP/USD, ignoring letter case only.
SELECT venue, currency, make_timestamp(epoch_us(ts)) AS ts, bid, ask FROM fx_quotes WHERE upper(currency) = 'GBP/USD'
