WITH split AS (
  SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              AS fields
  FROM export_lines
), headers AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header
  FROM split GROUP BY ALL
), records AS (
  SELECT file_name, len(fields) > len(header) AS surplus,
         fields[list_position(header, 'transaction_id')] AS transaction_id,
         fields[list_position(header, 'timestamp')] AS timestamp,
         fields[list_position(header, 'customer_id')] AS customer_id,
         fields[list_position(header, 'amount')] AS amount
  FROM split JOIN headers USING (file_name)
  WHERE line_no > header_no AND line_text <> ''
), typed AS (
  SELECT *,
         if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?'),
            try_cast(timestamp AS TIMESTAMPTZ), NULL) AS instant,
         if(regexp_full_match(amount, '[+-]?[0-9]{1,15}([.][0-9]+)?'),
            try_cast(amount AS DECIMAL(18, 2)), NULL) AS money
  FROM records
), files AS (
  SELECT file_name, count(surplus) AS rows_read, sum(money) AS money,
         count(*) FILTER (NOT surplus AND transaction_id IS NOT NULL AND customer_id IS NOT NULL
                          AND instant IS NOT NULL AND money IS NOT NULL) = rows_read AS ok,
         rows_read - count(transaction_id) AS null_transaction_id,
         rows_read - count(timestamp) AS null_timestamp,
         rows_read - count(customer_id) AS null_customer_id,
         rows_read - count(amount) AS null_amount
  FROM headers LEFT JOIN typed USING (file_name)
  GROUP BY file_name
)
SELECT file_name, ok, rows_read, null_transaction_id, null_timestamp, null_customer_id, null_amount,
       if(ok, rows_read, 0) AS rows_loaded, if(ok, coalesce(money, 0), 0) AS amount_loaded
FROM files
