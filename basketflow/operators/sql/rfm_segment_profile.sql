-- uses: rfm_segments
-- Customers and mean recency, frequency and spend per segment.
WITH g AS (
    SELECT customer_segment, count(*) AS customers, sum(recency) AS rs, sum(frequency) AS fs,
           sum(CAST(round(monetary * 100) AS HUGEINT)) AS ms
    FROM rfm_segments GROUP BY customer_segment
)
SELECT customer_segment, customers,
       CAST((200 * rs + customers) // (2 * customers) AS DOUBLE) / 100 AS avg_recency,
       CAST((200 * fs + customers) // (2 * customers) AS DOUBLE) / 100 AS avg_frequency,
       CAST(sign(ms) * ((200 * abs(ms) + 100 * customers) // (200 * customers)) AS DOUBLE) / 100 AS avg_monetary
FROM g
