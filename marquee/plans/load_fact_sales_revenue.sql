SELECT * FROM fact_sales_revenue
