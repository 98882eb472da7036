SELECT sha256(store_id) AS store_key, * FROM stores
