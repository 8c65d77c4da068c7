"""SQL (DuckDB dialect) stating what the rental report and the later batches return."""

from quaywise.plans.rental_sql import DIM_CUSTOMER, DIM_DATE, DIM_MOVIE, DIM_STORE, FACT_SALES

SALES_CUBE = f"""
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(rating) = 0 AS by_rating,
       month, country, rating, count(*) AS sales, CAST(sum(sales_amount) AS DECIMAL(15,2)) AS revenue
FROM (SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, c.country, m.rating, f.sales_amount
      FROM ({FACT_SALES}) f
      LEFT JOIN ({DIM_CUSTOMER}) c USING (customer_key)
      LEFT JOIN ({DIM_MOVIE}) m USING (movie_key)) s
GROUP BY CUBE (month, country, rating)
"""

RENTAL_TABLES_AFTER_BATCH = f"""
WITH sales AS (SELECT count(*) FILTER (date_key < 20260701) AS before, count(*) AS after FROM ({FACT_SALES}) f),
     dates AS (SELECT count(*) FILTER (date_key < 20260701) AS before, count(*) AS after FROM ({DIM_DATE}) d)
SELECT 'dimDate' AS table_name, before AS stored_rows, after - before AS added_rows, after AS row_count FROM dates
UNION ALL SELECT 'factSales', before, after - before, after FROM sales
UNION ALL SELECT 'dimCustomer', count(*), 0, count(*) FROM ({DIM_CUSTOMER}) t
UNION ALL SELECT 'dimMovie', count(*), 0, count(*) FROM ({DIM_MOVIE}) t
UNION ALL SELECT 'dimStore', count(*), 0, count(*) FROM ({DIM_STORE}) t
"""
