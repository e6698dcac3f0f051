SELECT u.invoice_id, u.product_id, u.quantity, p.price
FROM productusage u
JOIN product p ON p.id = u.product_id
