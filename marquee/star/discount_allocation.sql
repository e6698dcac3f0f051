WITH lines AS (
    SELECT invoice_id, 'ticket' AS line_type, id AS item_id, price::DECIMAL(38,2) AS gross
    FROM ticket
    UNION ALL
    SELECT invoice_id, 'product', product_id, price::DECIMAL(38,2) * sum(quantity)::BIGINT
    FROM product_lines
    GROUP BY invoice_id, product_id, price
), cents AS (
    SELECT lines.*,
           (greatest(totaldiscount, 0) * 100)::HUGEINT AS to_spread,
           (gross * 100)::HUGEINT AS own,
           (sum(gross) OVER (PARTITION BY invoice_id) * 100)::HUGEINT AS whole
    FROM lines
    JOIN invoice i ON i.id = invoice_id
    WHERE gross > 0
), shares AS (
    SELECT *, to_spread * own // whole AS share, to_spread * own % whole AS remainder FROM cents
), settled AS (
    SELECT *,
           share + (
               row_number() OVER (
                   PARTITION BY invoice_id ORDER BY remainder DESC, line_type = 'product', item_id
               ) <= to_spread - sum(share) OVER (PARTITION BY invoice_id)
           )::INT AS given
    FROM shares
)
SELECT invoice_id, line_type, item_id, gross,
       (given::BIGINT * 0.01)::DECIMAL(38,2) AS discount,
       gross - discount AS net
FROM settled
