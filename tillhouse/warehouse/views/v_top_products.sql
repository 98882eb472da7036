-- Equal revenues are counted first and then ranked within narrow bands, so no task sorts all products.
WITH totals AS (
    SELECT product_key, count(*) AS orders, sum(quantity) AS units, sum(cents) AS cents
    FROM {db}.sales_in_cents GROUP BY product_key
), labels AS (
    SELECT product_key, max(struct(effective_from, product_name, category, product_id)) AS label
    FROM {db}.dim_product WHERE is_current GROUP BY product_key
), products AS (
    SELECT label.*, orders, units, cents, coalesce(cents, -9223372036854775807) AS level
    FROM totals JOIN labels USING (product_key)
), levels AS (
    SELECT level, int(sign(level) * floor(256 * log2(abs(double(level)) + 1))) AS band, count(*) AS tied
    FROM products GROUP BY level
), bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS in_higher_bands FROM levels GROUP BY band
), standings AS (
    SELECT level, in_higher_bands + sum(tied) OVER (PARTITION BY band ORDER BY level DESC) - tied AS ahead
    FROM levels JOIN bands USING (band)
)
SELECT product_id, product_name, category, cents / 100 AS total_revenue, units AS total_units,
       orders AS total_orders, int(ahead + 1) AS revenue_rank
FROM products JOIN standings USING (level)
