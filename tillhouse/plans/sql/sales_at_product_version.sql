SELECT DISTINCT ON (order_id) order_id, s.product_id, transaction_date, unit_price,
       product_key, effective_from, current_unit_price AS version_unit_price
FROM sales AS s LEFT JOIN product_versions AS v
  ON v.product_id = s.product_id AND effective_from <= transaction_date
 AND transaction_date < coalesce(effective_to, 'infinity')
ORDER BY effective_from DESC, product_key DESC, current_unit_price DESC NULLS LAST
