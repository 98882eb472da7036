SELECT order_id, 'not_null' AS expectation, 'product_id' AS column_name, store_id, batch_id
FROM silver WHERE product_id IS NULL
UNION ALL SELECT order_id, 'between', 'quantity', store_id, batch_id FROM silver
          WHERE quantity NOT BETWEEN 1 AND 10000
UNION ALL SELECT order_id, 'between', 'unit_price', store_id, batch_id FROM silver
          WHERE unit_price NOT BETWEEN 0 AND 100000
UNION ALL SELECT order_id, 'in_set', 'payment_method', store_id, batch_id FROM silver
          WHERE payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'mobile_pay', 'unknown')
