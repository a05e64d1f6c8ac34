WITH worth AS (
  SELECT customer_type, sum(amount) AS ltv, count(DISTINCT customer_id) AS valued
  FROM ledger
  WHERE category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
  GROUP BY ALL
), acquired AS (
  SELECT customer_type, date_trunc('month', timestamp)::DATE AS month
  FROM ledger WHERE transaction_type = 'Subscription'
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY timestamp, customer_type DESC NULLS LAST) = 1
), spend AS (
  SELECT date_trunc('month', timestamp)::DATE AS month, sum(abs(amount)) AS marketing_expense
  FROM ledger WHERE category = 'Marketing Cost' GROUP BY ALL
), priced AS (
  SELECT customer_type,
         round(100 * marketing_expense / count(*) OVER (PARTITION BY month))::DECIMAL(36, 0) * 0.01
           AS cost
  FROM acquired JOIN spend USING (month)
), costs AS (
  SELECT customer_type, sum(cost) AS cac, count(*) AS costed FROM priced GROUP BY ALL
)
SELECT customer_type, ltv::DOUBLE / valued AS avg_ltv, cac::DOUBLE / costed AS avg_cac,
       round(10000 * ltv * costed / nullif(100 * cac * valued, 0)) / 100 AS ltv_cac_ratio
FROM worth JOIN costs USING (customer_type)
