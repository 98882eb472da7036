SELECT DISTINCT region FROM stores
