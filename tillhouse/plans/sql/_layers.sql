-- The layers and models that the statements of this folder build on. DuckDB computes only those in use.
WITH
-- JSON objects from the topic and from export files, and the event fields in them.
documents_of_files AS (
    SELECT file_name, landed_at, file_text,
           CASE json_type(TRY_CAST(file_text AS JSON))
               WHEN 'ARRAY' THEN json_extract(TRY_CAST(file_text AS JSON), '$[*]')
               WHEN 'OBJECT' THEN [TRY_CAST(file_text AS JSON)]
           END AS elements,
           coalesce(len(list_filter(elements, lambda e: coalesce(json_type(e), '') != 'OBJECT')) = 0, false) AS readable
    FROM export_files
),
objects AS (
    SELECT decode(msg_key) AS kafka_key, decode(msg_value) AS raw_json, msg_topic AS source_topic,
           msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_timestamp AS kafka_timestamp,
           TRY_CAST(decode(msg_value) AS JSON) AS body
    FROM topic_messages
    UNION ALL BY NAME
    SELECT file_name, unnest(elements) AS body FROM documents_of_files WHERE readable
),
parsed AS (
    SELECT * EXCLUDE (body),
           body ->> 'order_id' AS order_id, body ->> 'product_id' AS product_id,
           body ->> 'product_name' AS product_name, body ->> 'category' AS category,
           CASE WHEN json_type(body, 'quantity') LIKE '%BIGINT'
                THEN TRY_CAST(body ->> 'quantity' AS INT) END AS quantity,
           CASE WHEN json_type(body, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> 'unit_price' AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(body, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> 'total_amount' AS DOUBLE) END AS total_amount,
           body ->> 'store_id' AS store_id, body ->> 'store_name' AS store_name, body ->> 'region' AS region,
           body ->> 'state' AS state, body ->> 'city' AS city, body ->> 'payment_method' AS payment_method,
           body ->> 'customer_segment' AS customer_segment, body ->> 'transaction_timestamp' AS transaction_timestamp,
           body ->> 'event_type' AS event_type, body ->> '_is_duplicate' AS _is_duplicate,
           body ->> 'sales_channel' AS sales_channel
    FROM objects
),
messages AS (
    SELECT * EXCLUDE (file_name), 'kafka' AS source_system,
           sha256(concat_ws('||', order_id, product_id, store_id, transaction_timestamp)) AS row_hash
    FROM parsed WHERE file_name IS NULL
),

-- Every readable time text, with the UTC time that it stands for.
time_texts AS (
    SELECT transaction_timestamp AS time_text FROM bronze_transactions
    UNION SELECT trim(transaction_timestamp, ' ') FROM bronze_transactions
    UNION SELECT transaction_timestamp FROM messages
    UNION SELECT trim(transaction_timestamp, ' ') FROM stage_records
),
times AS (
    SELECT time_text,
           TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           - coalesce(TRY_CAST(ltrim(nullif(regexp_extract(time_text, '[+-]\d\d:\d\d$'), ''), '+')
                               || ':00' AS INTERVAL),
                      INTERVAL 0 HOUR) AS utc_time
    FROM time_texts
    WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
),

-- Bronze rows and topic messages, cleaned as for Silver and numbered within their order.
arrivals AS (
    SELECT 'bronze' AS origin, * FROM bronze_transactions
    UNION ALL BY NAME
    SELECT 'topic' AS origin, *, kafka_timestamp AS ingestion_timestamp FROM messages WHERE order_id IS NOT NULL
),
cleaned AS (
    SELECT order_id, product_id, coalesce(a.product_name, 'Unknown Product') AS product_name,
           array_to_string(list_transform(string_split(trim(coalesce(a.category, 'Uncategorized'), ' '), ' '),
                                          lambda word: upper(word[1]) || lower(word[2:])), ' ') AS category,
           coalesce(a.quantity, 1) AS quantity, coalesce(a.unit_price, 0) AS unit_price,
           coalesce(a.total_amount, coalesce(a.quantity, 1) * coalesce(a.unit_price, 0)) AS total_amount,
           store_id, store_name, region, state, city,
           lower(trim(coalesce(a.payment_method, 'unknown'), ' ')) AS payment_method,
           coalesce(a.customer_segment, 'unknown') AS customer_segment,
           utc_time AS transaction_timestamp, utc_time::DATE AS transaction_date, event_type,
           ingestion_timestamp, batch_id, row_hash,
           (floor(epoch(ingestion_timestamp)) - floor(epoch(utc_time)))::BIGINT AS lag_seconds,
           coalesce(lag_seconds > 300, false) AS is_late_arrival,
           origin,
           row_number() OVER (of_order ORDER BY ingestion_timestamp, kafka_partition, kafka_offset) AS arrival_no,
           count(*) OVER of_order AS arrival_count
    FROM arrivals AS a LEFT JOIN times ON time_text = a.transaction_timestamp
    WINDOW of_order AS (PARTITION BY origin, order_id)
),
silver AS (
    SELECT * EXCLUDE (lag_seconds, origin, arrival_no, arrival_count)
    FROM cleaned WHERE origin = 'bronze' AND arrival_no = 1
),
merged_silver AS (
    SELECT * EXCLUDE (processed_timestamp), false AS inserted FROM silver_loaded
    UNION ALL BY NAME
    SELECT *, true AS inserted FROM silver ANTI JOIN silver_loaded USING (order_id)
),
corrections AS (
    SELECT newest.* EXCLUDE (lag_seconds, origin, arrival_no, arrival_count),
           if(stored.order_id IS NULL, 'inserted', 'updated') AS change_kind
    FROM cleaned AS newest LEFT JOIN silver_loaded AS stored ON stored.order_id = newest.order_id
    WHERE origin = 'bronze' AND arrival_no = arrival_count
      AND (stored.order_id IS NULL OR newest.ingestion_timestamp > stored.ingestion_timestamp)
),
corrected_silver AS (
    SELECT * FROM corrections
    UNION ALL BY NAME
    SELECT * EXCLUDE (processed_timestamp), 'unchanged' AS change_kind
    FROM silver_loaded ANTI JOIN corrections USING (order_id)
),
sales AS (SELECT *, total_amount::DECIMAL(18, 2) AS amount FROM cleaned WHERE origin = 'bronze' AND arrival_no = 1),
topic_sales AS (
    SELECT *, total_amount::DECIMAL(18, 2) AS amount FROM cleaned WHERE origin = 'topic' AND arrival_no = 1
),
dated_sales AS (SELECT * FROM sales WHERE year(transaction_date) BETWEEN 2020 AND 2030),

-- The dimensions, and the sales that the dashboard shows.
stores AS (
    SELECT store_id, store_name, region, state, city FROM sales WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) = 1
),
products AS (
    SELECT sha256(concat_ws('||', product_id, product_name, category, unit_price)) AS product_key,
           product_id, product_name, category, unit_price AS current_unit_price,
           DATE '2024-04-10' AS effective_from, NULL::DATE AS effective_to, true AS is_current
    FROM sales WHERE product_id IS NOT NULL
    QUALIFY row_number()
            OVER (PARTITION BY product_id ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC) = 1
),
store_sales AS (SELECT stores.*, transaction_date, quantity, amount FROM sales JOIN stores USING (store_id)),
product_sales AS (
    SELECT product_id, p.product_name, p.category, transaction_date, quantity, amount
    FROM sales JOIN products AS p USING (product_id)
),
dashboard_sales AS (
    SELECT * FROM store_sales
    WHERE transaction_date BETWEEN '2024-03-11' AND '2024-04-10' AND region IN ('Lakeside', 'Salt Coast', 'Uplands')
),

-- The warehouse's models.
staged AS (
    SELECT order_id, product_id,
           coalesce(nullif(trim(r.product_name, ' '), ''), 'Unknown Product') AS product_name,
           coalesce(nullif(trim(r.category, ' '), ''), 'Uncategorized') AS category,
           coalesce(r.quantity, 1) AS quantity, coalesce(r.unit_price, 0) AS unit_price,
           coalesce(r.total_amount, r.quantity * r.unit_price) AS total_amount,
           store_id, coalesce(nullif(trim(r.store_name, ' '), ''), 'Unknown Store') AS store_name, region, state, city,
           coalesce(lower(trim(r.payment_method, ' ')), 'unknown') AS payment_method,
           coalesce(lower(trim(r.customer_segment, ' ')), 'unknown') AS customer_segment,
           transaction_timestamp, transaction_timestamp::DATE AS transaction_date,
           event_type, ingestion_timestamp, batch_id, row_hash, _loaded_at
    FROM raw_transactions AS r WHERE order_id || product_id || store_id IS NOT NULL
),
staged_products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category, unit_price AS current_unit_price FROM staged
    ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC, unit_price DESC, product_name DESC, category DESC
),
staged_stores AS (
    SELECT DISTINCT ON (store_id) store_id, store_name, region, state, city FROM staged
    ORDER BY transaction_timestamp DESC NULLS LAST, order_id DESC, store_name DESC,
             region DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST
),
enriched AS (
    SELECT staged.*, current_unit_price AS catalog_unit_price, unit_price != current_unit_price AS has_price_discrepancy
    FROM staged JOIN staged_products USING (product_id)
),
mart_facts AS (
    SELECT sha256(order_id || '||' || coalesce(transaction_timestamp::VARCHAR, '__NULL__')) AS sale_key, order_id,
           sha256(product_id) AS product_key, sha256(store_id) AS store_key,
           strftime(transaction_date, '%Y%m%d')::INT AS date_key,
           quantity, unit_price, total_amount, payment_method, customer_segment, transaction_timestamp
    FROM staged
),
checked_records AS (
    SELECT s.*, utc_time, landed_at = min(landed_at) OVER (PARTITION BY file_name) AS is_first_delivery,
           coalesce(
               NOT regexp_full_match(quantity, ' *[+-]?\d+ *')
               OR (quantity IS NOT NULL AND TRY_CAST(quantity AS INT) IS NULL)
               OR NOT regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               OR NOT regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               OR (transaction_timestamp IS NOT NULL AND utc_time IS NULL)
               OR length(product_name) > 500 OR length(row_hash) > 256 OR length(store_name) > 200 OR length(state) > 10
               OR greatest(length(order_id), length(category), length(city)) > 100
               OR greatest(length(product_id), length(store_id), length(region), length(payment_method),
                           length(customer_segment), length(event_type), length(batch_id)) > 50,
               false) AS rejected
    FROM stage_records AS s LEFT JOIN times ON time_text = trim(transaction_timestamp, ' ')
),
-- Each CSV field is matched together with the comma before it.
csv_records AS (
    SELECT file_name, list_name,
           list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
           AS fields
    FROM csv_lines WHERE line_no > 1 AND line_text != ''
),

-- The results of the layers' check suites, and the recent days' volume scores.
check_results AS (
    SELECT 'bronze' AS layer, count(*) AS element_count, unnest([
        {'expectation': 'row_count', 'column_name': '*', 'unexpected_count': (count(*) NOT BETWEEN 1 AND 1e7)::BIGINT},
        ('column_exists', 'order_id', 0),
        ('column_exists', 'ingestion_timestamp', 0),
        ('not_null', 'order_id', count(*) - count(order_id)),
        ('regex', 'order_id',
         count(*) FILTER (NOT regexp_full_match(order_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))),
        ('in_set', 'event_type', count(*) FILTER (event_type NOT IN ('purchase', 'return', 'exchange')))
    ], recursive := true) FROM bronze_transactions
    UNION ALL
    SELECT 'silver', count(*), unnest([
        {'expectation': 'row_count', 'column_name': '*', 'unexpected_count': (count(*) NOT BETWEEN 1 AND 1e7)::BIGINT},
        ('unique', 'order_id', count(*) - count(DISTINCT order_id)),
        ('not_null', 'order_id', count(*) - count(order_id)),
        ('not_null', 'product_id', count(*) - count(product_id)),
        ('between', 'quantity', count(*) FILTER (quantity NOT BETWEEN 1 AND 10000)),
        ('between', 'unit_price', count(*) FILTER (unit_price NOT BETWEEN 0 AND 100000)),
        ('in_set', 'payment_method',
         count(*) FILTER (payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'mobile_pay', 'unknown')))
    ], recursive := true) FROM silver
    UNION ALL
    SELECT 'gold', count(*), unnest([
        {'expectation': 'row_count', 'column_name': '*', 'unexpected_count': (count(*) NOT BETWEEN 1 AND 5e7)::BIGINT},
        ('unique', 'sale_key', count(*) - count(DISTINCT concat_ws('||', order_id, transaction_timestamp))),
        ('not_null', 'product_key', count(*) - count(product_id)),
        ('not_null', 'store_key', count(*) - count(store_id)),
        ('not_null', 'date_key', count(*) - count(transaction_date)),
        ('between', 'date_key', count(*) FILTER (year(transaction_date) NOT BETWEEN 2020 AND 2030)),
        ('between', 'total_amount', count(*) FILTER (total_amount NOT BETWEEN 0 AND 1000000))
    ], recursive := true) FROM silver
),
recent_day_scores AS (
    SELECT transaction_date AS sale_date, count(*) AS txn_count,
           avg(count(*)) OVER before AS mean, stddev_pop(count(*)) OVER before AS std,
           (txn_count - mean) / std AS z_score
    FROM sales WHERE transaction_date >= '2024-03-01' GROUP BY transaction_date
    WINDOW before AS (ORDER BY transaction_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER before = 30 AND std > 0
)
