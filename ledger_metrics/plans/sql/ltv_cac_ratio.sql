WITH worth AS (
  SELECT customer_type, sum(lifetime_value) AS ltv, count(lifetime_value) AS valued
  FROM customer_lifetime_values GROUP BY ALL
), costs AS (
  SELECT customer_type, sum(customer_acquisition_cost) AS cac,
         count(customer_acquisition_cost) AS costed
  FROM customer_acquisition_costs GROUP BY ALL
)
SELECT customer_type, ltv::DOUBLE / valued AS avg_ltv, cac::DOUBLE / costed AS avg_cac,
       round(10000 * ltv * costed / nullif(100 * cac * valued, 0)) / 100 AS ltv_cac_ratio
FROM worth JOIN costs USING (customer_type)
ORDER BY ltv_cac_ratio DESC NULLS LAST
