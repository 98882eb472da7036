WITH prices AS (
    SELECT DISTINCT ON (product_id) product_id, current_unit_price AS catalog_unit_price
    FROM product_versions WHERE is_current ORDER BY effective_from DESC, current_unit_price DESC NULLS LAST
)
SELECT DISTINCT kafka_partition AS msg_partition, kafka_offset AS msg_offset, order_id, product_id, store_id,
       unit_price, catalog_unit_price
FROM messages JOIN prices USING (product_id) WHERE order_id IS NOT NULL AND unit_price != catalog_unit_price
