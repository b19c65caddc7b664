-- uses: rfm_scores
-- Segment per customer record, first matching rule wins.
SELECT customer_id, recency, frequency, monetary, r_score, m_score, f_score,
       CASE WHEN r_score = 4 AND f_score >= 2 AND m_score >= 3 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk'
            WHEN r_score >= 3 AND f_score = 1 THEN 'Recent New Customers'
            ELSE 'Lost/One-Time Low Spenders' END AS customer_segment
FROM rfm_scores
