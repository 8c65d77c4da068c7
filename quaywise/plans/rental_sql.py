"""SQL (DuckDB dialect) stating what the rental queries return.

The statements read the normalised rental tables (payment, rental, inventory,
film, film_language, renter, address, store, staff) by name. Validity dates
are the current date.
"""

PAYMENT_REVENUE = "SELECT payment_date AS date, amount AS revenue FROM payment"

REVENUE_PREVIEW = """
SELECT CAST(row_number() OVER (ORDER BY payment_date, amount) AS INTEGER) AS rank,
       payment_date AS date, amount AS revenue
FROM payment ORDER BY payment_date, amount LIMIT 5
"""

DIM_DATE = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
       CAST(weekofyear(d) AS SMALLINT) AS week, isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payment) t
"""

DIM_CUSTOMER = """
SELECT r.customer_id AS customer_key, r.customer_id, r.first_name, r.last_name, r.email,
       a.address, a.address2, a.district, a.city, a.country, a.postal_code, a.phone,
       r.active, CAST(r.create_date AS TIMESTAMP) AS create_date,
       current_date AS start_date, current_date AS end_date
FROM renter r JOIN address a ON r.address_id = a.address_id
"""

_FEATURES = """CASE WHEN f.special_features IS NULL THEN NULL ELSE
  '{' || array_to_string(list_transform(f.special_features, lambda x:
     CASE WHEN x IS NULL THEN 'NULL'
          WHEN x = '' OR regexp_matches(x, '[ ,"{}\\\\]')
          THEN '"' || regexp_replace(x, '(["\\\\])', '\\\\\\1', 'g') || '"'
          ELSE x END), ',') || '}' END"""

DIM_MOVIE = f"""
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
       rtrim(l.name) AS language, rtrim(o.name) AS original_language,
       f.rental_duration, f.length, f.rating, {_FEATURES} AS special_features
FROM film f JOIN film_language l ON f.language_id = l.language_id
LEFT JOIN film_language o ON f.original_language_id = o.language_id
"""

DIM_STORE = """
SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, a.city,
       a.country, a.postal_code, m.first_name AS manager_first_name,
       m.last_name AS manager_last_name, current_date AS start_date, current_date AS end_date
FROM store s JOIN staff m ON s.manager_staff_id = m.staff_id
JOIN address a ON m.address_id = a.address_id
"""

_SALES_ROWS = """
SELECT CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date)
            AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       p.amount AS sales_amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""

FACT_SALES = f"""
SELECT CAST(row_number() OVER (ORDER BY date_key, customer_key, movie_key, store_key,
         sales_amount) AS BIGINT) AS sales_key,
       date_key, customer_key, movie_key, store_key, sales_amount
FROM ({_SALES_ROWS}) s
"""

FACT_SALES_ORPHANS = f"""
WITH fact AS ({_SALES_ROWS}), dd AS ({DIM_DATE}), dc AS ({DIM_CUSTOMER}),
     dm AS ({DIM_MOVIE}), ds AS ({DIM_STORE})
SELECT 'date' AS dimension, CAST(date_key AS BIGINT) AS key_value, count(*) AS fact_rows
FROM fact WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd) GROUP BY 1, 2
UNION ALL
SELECT 'customer', customer_key, count(*) FROM fact
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dc) GROUP BY 1, 2
UNION ALL
SELECT 'movie', movie_key, count(*) FROM fact
WHERE movie_key IS NOT NULL AND movie_key NOT IN (SELECT movie_key FROM dm) GROUP BY 1, 2
UNION ALL
SELECT 'store', store_key, count(*) FROM fact
WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM ds) GROUP BY 1, 2
"""

RENTAL_TABLE_COUNTS = f"""
SELECT 'dimDate' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({DIM_DATE}) t
UNION ALL SELECT 'dimCustomer', count(*) FROM ({DIM_CUSTOMER}) t
UNION ALL SELECT 'dimMovie', count(*) FROM ({DIM_MOVIE}) t
UNION ALL SELECT 'dimStore', count(*) FROM ({DIM_STORE}) t
UNION ALL SELECT 'factSales', count(*) FROM ({_SALES_ROWS}) t
"""

_TABLES = {
    "dimCustomer": (DIM_CUSTOMER, "customer_key",
                    ["customer_key", "customer_id", "first_name", "last_name", "email", "address",
                     "address2", "district", "city", "country", "postal_code", "phone",
                     "create_date", "start_date", "end_date"]),
    "dimMovie": (DIM_MOVIE, "movie_key",
                 ["movie_key", "film_id", "title", "language", "rental_duration", "length",
                  "rating", "special_features"]),
    "dimStore": (DIM_STORE, "store_key",
                 ["store_key", "store_id", "address", "district", "city", "country",
                  "manager_first_name", "manager_last_name", "start_date", "end_date"]),
    "factSales": (FACT_SALES, "sales_key",
                  ["sales_key", "date_key", "customer_key", "movie_key", "store_key",
                   "sales_amount"]),
    "dimDate": (DIM_DATE, "date_key",
                ["date_key", "date", "year", "quarter", "month", "day", "week"]),
}


def _constraint_checks() -> str:
    parts = []
    for name, (sql, key, required) in _TABLES.items():
        for c in required:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"'not_null' AS rule, CAST(count(*) AS BIGINT) AS violations "
                         f"FROM ({sql}) t WHERE {c} IS NULL")
        parts.append(
            f"SELECT '{name}', '{key}', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
            f"(SELECT {key}, count(*) AS n FROM ({sql}) t GROUP BY {key}) g "
            f"WHERE {key} IS NULL OR n > 1")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") c WHERE violations > 0"


RENTAL_CONSTRAINT_CHECK = _constraint_checks()
