SELECT createdate::DATE AS sale_date, count(*) AS invoice_count,
       count(last_change_id) AS changed_count, coalesce(sum(totaldiscount), 0) AS discount,
       coalesce(sum(totalamount), 0) AS final_amount
FROM invoice_change_merge
GROUP BY 1
