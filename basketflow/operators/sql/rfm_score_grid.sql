-- uses: rfm_segments
SELECT r_score, f_score, m_score, max(customer_segment) AS customer_segment, count(*) AS customers
FROM rfm_segments GROUP BY r_score, f_score, m_score
