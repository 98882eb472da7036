-- Whole cents add up exactly and cheaply. Only an amount next to half a cent needs its decimal digits.
SELECT product_key, store_key, date_key, quantity, payment_method, transaction_timestamp,
       if(abs(total_amount * 100 - rint(total_amount * 100)) < 0.25,
          try_cast(rint(total_amount * 100) AS BIGINT),
          bigint(try_cast(total_amount AS DECIMAL(18, 2)) * 100)) AS cents
FROM {db}.fact_sales
