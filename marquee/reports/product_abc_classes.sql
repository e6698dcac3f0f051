WITH sales AS (
    SELECT p.id AS product_id, count(u.product_id) AS line_count,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(units * p.price::DECIMAL(38,2), 0) AS revenue
    FROM product p
    LEFT JOIN (SELECT * FROM productusage WHERE invoice_id IN (SELECT id FROM invoice)) u
           ON u.product_id = p.id
    GROUP BY p.id, p.price
), earners AS (
    SELECT product_id, sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS ahead,
           sum(revenue) OVER () AS total
    FROM sales
    WHERE revenue > 0
)
SELECT sales.*,
       CASE WHEN line_count = 0 THEN 'unsold'
            WHEN revenue <= 0 THEN 'no_revenue'
            WHEN ahead * 5 < total * 4 THEN 'A'
            WHEN ahead * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM sales
LEFT JOIN earners USING (product_id)
