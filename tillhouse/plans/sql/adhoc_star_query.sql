SELECT stores.region, products.category, isodow(transaction_date) > 5 AS is_weekend,
       count(*) AS order_count, sum(amount)::DOUBLE AS revenue
FROM sales JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE transaction_date BETWEEN '2024-01-01' AND '2024-03-31' AND stores.region IN ('Lakeside', 'River Bend')
  AND products.category IN ('Kitchen & Dining', 'Pantry', 'Pet Care')
GROUP BY ALL
