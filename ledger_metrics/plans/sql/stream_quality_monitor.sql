WITH dictionary AS (
  SELECT coalesce(list(column_name || '=' || allowed_value), []) AS allowed FROM field_domains
), judged AS (
  SELECT created_at::DATE AS load_date,
         transaction_type IS NULL OR category IS NULL OR payment_status IS NULL AS incomplete,
         NOT list_has_all((SELECT allowed FROM dictionary), [
           'transaction_type=' || transaction_type, 'subscription_plan=' || subscription_plan,
           'category=' || category, 'region=' || region,
           'payment_status=' || payment_status, 'customer_type=' || customer_type]) AS invalid,
         coalesce(created_at > timestamp + INTERVAL 24 HOUR, false) AS late
  FROM ledger
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (invalid) AS invalid_rows, count(*) FILTER (late) AS late_rows,
       count(*) FILTER (NOT (incomplete OR invalid OR late)) AS clean_rows,
       clean_rows / row_count AS quality_score
FROM judged
GROUP BY load_date
