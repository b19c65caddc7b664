-- uses: rfm_scores
SELECT customer_id, recency, r_score FROM rfm_scores
