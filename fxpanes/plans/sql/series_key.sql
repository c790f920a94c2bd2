-- Typed quotes labelled with venue, hyphen and pair.
SELECT venue, currency, make_timestamp(epoch_us(ts)) AS ts, bid, ask, venue || '-' || currency AS series FROM fx_quotes
