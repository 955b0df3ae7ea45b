-- The products that repeat an earlier one's name and brand.
SELECT product_id, min(product_id) OVER (PARTITION BY name_words, brand_words) AS kept_product_id,
       (SELECT count(DISTINCT order_item_id) FROM raw_order_items WHERE product_id = product.product_id) AS n_lines
FROM (
    SELECT product_id,
           regexp_extract_all(lower(product_name), '[^ ]+') AS name_words,
           regexp_extract_all(lower(brand), '[^ ]+') AS brand_words
    FROM raw_products
) AS product
WHERE len(name_words) > 0 AND len(brand_words) > 0
QUALIFY product_id > kept_product_id
