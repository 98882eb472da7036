SELECT * EXCLUDE (batch_id, lag_seconds, origin, arrival_no, arrival_count, amount) FROM topic_sales
