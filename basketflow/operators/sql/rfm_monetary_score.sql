-- uses: rfm_scores
SELECT customer_id, monetary, m_score FROM rfm_scores
