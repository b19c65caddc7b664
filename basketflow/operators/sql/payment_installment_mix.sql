-- Payments, orders, value, mean value and share of the type's value, per
-- payment type and installment count.
WITH g AS (
    SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
           sum(payment_value) AS paid, CAST(sum(payment_value) * 100 AS HUGEINT) AS c,
           count(payment_value) AS n
    FROM order_payments
    GROUP BY payment_type, payment_installments
), t AS (
    SELECT *, sum(c) OVER (PARTITION BY payment_type) AS tc FROM g
)
SELECT payment_type, payment_installments, payments, orders,
       CAST(round(paid, 2) AS DOUBLE) AS total_value,
       CASE WHEN n > 0 THEN CAST(sign(c) * ((200 * abs(c) + 100 * n) // (200 * n)) AS DOUBLE) / 100 END AS avg_value,
       CASE WHEN tc <> 0 THEN CAST(sign(c) * sign(tc) * ((20000 * abs(c) + abs(tc)) // (2 * abs(tc))) AS DOUBLE) / 100 END
           AS pct_of_type_value
FROM t
ORDER BY payment_type NULLS FIRST, payment_installments NULLS FIRST
