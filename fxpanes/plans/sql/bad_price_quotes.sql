-- GBP/USD quotes with a null bid or ask.
SELECT venue, currency, make_timestamp(epoch_us(ts)) AS ts, bid, ask FROM fx_quotes WHERE upper(currency) = 'GBP/USD' AND (bid IS NULL OR ask IS NULL)
