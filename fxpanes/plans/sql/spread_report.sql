-- Mean relative spread in basis points by venue, pair and day, with every subtotal.
SELECT venue, currency, make_timestamp(epoch_us(ts))::DATE AS day, count(*) AS quote_count,
       avg(10000 * (ask - bid) / ((ask + bid) / 2)) AS avg_spread_bp
FROM fx_quotes
WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0 AND bid <= 2 * ask AND ask <= 2 * bid
GROUP BY CUBE (venue, currency, day)
