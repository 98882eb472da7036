SELECT * EXCLUDE (sales_channel) FROM messages WHERE order_id IS NULL
