WITH input AS (
    SELECT o.order_id, c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
    FROM shop_orders o JOIN customers c USING (customer_id)
    WHERE o.order_status = 'delivered'
      AND NOT (year(o.order_purchase_timestamp) = 2018 AND month(o.order_purchase_timestamp) >= 9)
), cohort AS (
    SELECT person, min(month) AS cohort_month FROM input GROUP BY person
), size AS (
    SELECT cohort_month, count(*) AS cohort_persons FROM cohort GROUP BY cohort_month
), items AS (
    SELECT order_id, sum(price + coalesce(freight_value, 0)) AS spent FROM order_items GROUP BY order_id
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS month_number, cohort_persons,
       count(DISTINCT person) AS active_persons,
       round((100 * count(DISTINCT person))::DECIMAL(18, 4) / cohort_persons + 1e-9, 2) AS pct_active,
       count(*) AS total_orders, coalesce(sum(spent), 0) AS total_revenue
FROM input JOIN cohort USING (person) JOIN size USING (cohort_month) LEFT JOIN items USING (order_id)
GROUP BY cohort_month, month, cohort_persons
