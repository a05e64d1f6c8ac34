WITH periods AS (
  SELECT grain, date_trunc(grain, timestamp)::DATE AS period,
         sum(if(category = 'Revenue', amount, 0)) AS revenue,
         sum(if(category = 'Marketing Cost', amount, 0)) AS marketing_cost,
         sum(if(category = 'Operational Expense', amount, 0)) AS operational_expense,
         sum(if(category = 'Infrastructure Cost', amount, 0)) AS infrastructure_cost,
         sum(if(category = 'Customer Support', amount, 0)) AS customer_support,
         sum(if(category = 'R&D', amount, 0)) AS research_development,
         sum(if(category = 'Administrative', amount, 0)) AS administrative,
         sum(if(category IN ('Revenue', 'Marketing Cost', 'Operational Expense',
                             'Infrastructure Cost', 'Customer Support', 'R&D', 'Administrative'),
                0, amount)) AS unclassified
  FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ledger)
  GROUP BY ALL
)
SELECT *, marketing_cost + operational_expense + infrastructure_cost + customer_support
            + research_development + administrative AS total_expenses,
       revenue + total_expenses + unclassified AS net_income
FROM periods
