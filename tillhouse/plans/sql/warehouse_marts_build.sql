SELECT * FROM mart_facts
