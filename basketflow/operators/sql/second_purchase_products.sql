-- Per one-time buyer, each product of others who share one of theirs, scored person by person.
WITH o AS (
    SELECT order_id, customer_unique_id AS person FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered'
), has AS (SELECT DISTINCT person, product_id FROM o JOIN order_items USING (order_id)),
once AS (SELECT person FROM o GROUP BY person HAVING count(*) = 1),
scored AS (
    SELECT mine.person, theirs.product_id, count(*) AS score
    FROM once JOIN has AS mine USING (person)
    JOIN has AS link ON link.product_id = mine.product_id
    JOIN has AS theirs ON theirs.person = link.person
    WHERE NOT EXISTS (SELECT 1 FROM has AS own WHERE own.person = mine.person AND own.product_id = theirs.product_id)
    GROUP BY mine.person, theirs.product_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY score DESC, owners DESC, product_id) AS offer_rank
    FROM scored JOIN (SELECT product_id, count(*) AS owners FROM has GROUP BY product_id) USING (product_id)
)
SELECT person AS customer_unique_id, offer_rank, product_id, score FROM ranked WHERE offer_rank <= 3
