-- Reviews and mean whole days from creation to answer, per score.
WITH r AS (
    SELECT review_score,
           CASE WHEN review_answer_timestamp >= review_creation_date
                THEN date_sub('day', review_creation_date, review_answer_timestamp) END AS days
    FROM order_reviews
)
SELECT review_score, count(*) AS reviews,
       CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) AS DOUBLE) / 100 END AS avg_response_days
FROM r GROUP BY review_score
