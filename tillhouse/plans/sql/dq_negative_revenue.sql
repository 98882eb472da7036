SELECT sale_key, total_amount FROM mart_facts WHERE total_amount < 0
