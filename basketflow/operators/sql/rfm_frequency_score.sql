-- uses: rfm_scores
SELECT customer_id, frequency, f_score FROM rfm_scores
