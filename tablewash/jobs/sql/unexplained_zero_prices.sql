-- The lines priced at zero without a full discount.
SELECT * FROM raw_order_items WHERE unit_price_at_order = 0 AND discount_pct < 100
