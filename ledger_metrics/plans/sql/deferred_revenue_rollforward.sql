WITH collected AS (
  SELECT *, date_trunc('month', timestamp)::DATE AS collection_month,
         if(subscription_plan IN ('Enterprise', 'Custom'), 12, 1) AS term
  FROM ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
), flows AS (
  -- In twelfths of a cent, so that every share is whole.
  SELECT collection_month AS month, amount::DECIMAL(38, 2) * 1200 AS taken, 0 AS earned
  FROM collected
  UNION ALL
  SELECT (collection_month + to_months(unnest(range(term))::INTEGER))::DATE, 0,
         amount::DECIMAL(38, 2) * (1200 // term)
  FROM collected
), calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM flows
), monthly AS (
  SELECT month, coalesce(sum(taken), 0)::HUGEINT AS taken,
         coalesce(sum(earned), 0)::HUGEINT AS earned
  FROM calendar LEFT JOIN flows USING (month)
  GROUP BY ALL
), balances AS (
  SELECT *, sum(taken - earned) OVER (ORDER BY month) AS closing,
         closing - taken + earned AS opening
  FROM monthly
)
SELECT month,
       ((opening + 6 * sign(opening)) // 12)::DECIMAL(36, 0) * 0.01 AS opening_balance,
       ((taken + 6 * sign(taken)) // 12)::DECIMAL(36, 0) * 0.01 AS collected,
       ((earned + 6 * sign(earned)) // 12)::DECIMAL(36, 0) * 0.01 AS recognized,
       ((closing + 6 * sign(closing)) // 12)::DECIMAL(36, 0) * 0.01 AS closing_balance
FROM balances
