WITH input AS (
    SELECT r.*, c.customer_state
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_comment_message IS NOT NULL) r
    LEFT JOIN shop_orders o USING (order_id) LEFT JOIN customers c USING (customer_id)
), words AS (
    SELECT customer_state, review_score, unnest(list_distinct(list_transform(
        regexp_extract_all(review_comment_message, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'), lambda w: lower(w)))) AS term
    FROM input
), states AS (
    SELECT customer_state, avg(review_score) AS state_avg_review FROM input GROUP BY customer_state
)
SELECT w.customer_state, term, count(*) AS reviews, avg(review_score) AS avg_review, any_value(state_avg_review) AS state_avg_review
FROM words w JOIN states s ON w.customer_state IS NOT DISTINCT FROM s.customer_state
GROUP BY w.customer_state, term
