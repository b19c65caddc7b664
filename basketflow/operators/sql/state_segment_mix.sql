-- uses: rfm_segments
-- Segment mix per customer state.
WITH g AS (
    SELECT c.customer_state, s.customer_segment, count(*) AS customers
    FROM rfm_segments s LEFT JOIN customers c ON c.customer_id = s.customer_id
    GROUP BY c.customer_state, s.customer_segment
), t AS (SELECT *, sum(customers) OVER (PARTITION BY customer_state) AS total FROM g)
SELECT customer_state, customer_segment, customers,
       CAST((200 * 100 * customers + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_state
FROM t
