WITH split AS (
  SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
              AS fields
  FROM export_lines
), headers AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header
  FROM split GROUP BY ALL
)
SELECT file_name, line_no,
       fields[list_position(header, 'transaction_id')] AS transaction_id,
       fields[list_position(header, 'timestamp')] AS timestamp,
       fields[list_position(header, 'customer_id')] AS customer_id,
       fields[list_position(header, 'amount')] AS amount,
       fields[list_position(header, 'transaction_type')] AS transaction_type,
       fields[list_position(header, 'subscription_plan')] AS subscription_plan,
       fields[list_position(header, 'category')] AS category,
       fields[list_position(header, 'region')] AS region,
       fields[list_position(header, 'payment_status')] AS payment_status,
       fields[list_position(header, 'customer_type')] AS customer_type,
       fields[list_position(header, 'created_at')] AS created_at,
       fields[list_position(header, 'updated_at')] AS updated_at,
       len(fields) > len(header) AS surplus_fields
FROM split JOIN headers USING (file_name)
WHERE line_no > header_no AND line_text <> ''
