WITH charges AS (
  SELECT *, unnest((SELECT list(DISTINCT scenario) FROM price_scenarios)) AS scenario
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
)
SELECT scenario, date_trunc('month', timestamp)::DATE AS month, customer_type,
       sum(amount) AS baseline_mrr,
       fsum(amount * (1 + coalesce(price_change_pct, 0) / 100)
                   * (1 - coalesce(customer_loss_pct, 0) / 100)) AS scenario_mrr,
       count(DISTINCT customer_id) FILTER (price_change_pct IS NOT NULL) AS repriced_customers
FROM charges LEFT JOIN price_scenarios USING (scenario, subscription_plan)
GROUP BY ALL
