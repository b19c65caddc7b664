-- Mean freight, mean order price and their ratio for RJ and RS.
WITH g AS (
    SELECT customer_state,
           CAST(sum(freight_value) * 100 AS HUGEINT) AS f_n, count(freight_value) AS f_d,
           CAST(sum(price) * 100 AS HUGEINT) AS p_n, count(price) AS p_d
    FROM master_orders
    WHERE customer_state IN ('RJ', 'RS')
    GROUP BY customer_state
)
SELECT customer_state,
       CASE WHEN f_d > 0 THEN CAST(sign(f_n) * ((200 * abs(f_n) + 100 * f_d) // (200 * f_d)) AS DOUBLE) / 100 END AS avg_freight,
       CASE WHEN p_d > 0 THEN CAST(sign(p_n) * ((200 * abs(p_n) + 100 * p_d) // (200 * p_d)) AS DOUBLE) / 100 END AS avg_item_price,
       CASE WHEN p_n > 0 AND f_d > 0 THEN CAST(sign(f_n) * ((200 * 100 * abs(f_n) * p_d + f_d * p_n) // (2 * f_d * p_n)) AS DOUBLE) / 100 END AS freight_to_price_ratio
FROM g
