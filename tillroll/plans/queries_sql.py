"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes the result of the query of the same name in
:mod:`tillroll.plans.queries` directly from the raw tables, registered as views
under their own names. The tests run both and compare; the SQL is a statement
of the rules, not a fast path.
"""

# Distinct sales lines with the parsed order date (odate) and the raw text.
SALES_LINES_CTE = """
lines AS (SELECT DISTINCT * FROM sales_feed),
parsed AS (
  SELECT *, order_date AS order_text,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d')
                        ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS DATE) END AS odate
  FROM lines),
problems AS (
  SELECT * FROM (
    SELECT src_file, src_line, 'order_date' AS column_name,
           CASE WHEN order_text IS NULL THEN 'null' WHEN odate IS NULL THEN 'bad_date' END AS problem FROM parsed
    UNION ALL SELECT src_file, src_line, 'customer_id', CASE WHEN customer_id IS NULL THEN 'null'
           WHEN length(customer_id) > 10 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'product_id', CASE WHEN product_id IS NULL THEN 'null'
           WHEN length(product_id) > 10 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'store_id', CASE WHEN store_id IS NULL THEN 'null'
           WHEN length(store_id) > 10 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'gender', CASE WHEN length(gender) > 10 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'customer_name', CASE WHEN length(customer_name) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'city', CASE WHEN length(city) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'product_name', CASE WHEN length(product_name) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'category', CASE WHEN length(category) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'brand', CASE WHEN length(brand) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'store_name', CASE WHEN length(store_name) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'region', CASE WHEN length(region) > 255 THEN 'too_long' END FROM parsed
    UNION ALL SELECT src_file, src_line, 'revenue', CASE WHEN abs(CAST(price AS DECIMAL(38,2)) * quantity) >= 100000000
           THEN 'overflow' END FROM parsed
  ) WHERE problem IS NOT NULL),
valid AS (
  SELECT p.* FROM parsed p
  WHERE NOT EXISTS (SELECT 1 FROM problems q WHERE q.src_file = p.src_file AND q.src_line = p.src_line)),
key_check AS (
  SELECT transaction_id, count(*) AS lines,
         CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem
  FROM lines GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1),
loadable AS (
  SELECT * FROM valid WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM key_check WHERE transaction_id IS NOT NULL)),
dim_date AS (
  SELECT CAST(dense_rank() OVER (ORDER BY odate) AS INTEGER) AS date_id, odate AS order_date,
         CAST(day(odate) AS INTEGER) AS day, CAST(month(odate) AS INTEGER) AS month,
         CAST(year(odate) AS INTEGER) AS year, dayname(odate) AS weekday
  FROM (SELECT DISTINCT odate FROM valid)),
fact_sales AS (
  SELECT l.transaction_id AS sale_id, product_id, customer_id, store_id, d.date_id, quantity,
         CAST(price * quantity AS DECIMAL(10,2)) AS revenue, discount
  FROM loadable l JOIN dim_date d ON l.odate = d.order_date)
"""

PAYMENT_ROWS_CTE = """
prows AS (SELECT DISTINCT * FROM payments_feed),
pkey_check AS (
  SELECT transaction_id, count(*) AS rows,
         CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem
  FROM prows GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) > 1),
pannotated AS (
  SELECT *,
    list_sort(list_distinct(list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id:null' END,
      CASE WHEN transaction_id IN (SELECT transaction_id FROM pkey_check WHERE transaction_id IS NOT NULL)
           THEN 'transaction_id:duplicate' END,
      CASE WHEN length(customer_id) > 10 THEN 'customer_id:too_long' END,
      CASE WHEN length(payment_method) > 50 THEN 'payment_method:too_long' END], lambda x: x IS NOT NULL))) AS reasons
  FROM prows),
fact_transactions AS (
  SELECT transaction_id, customer_id, amount, payment_method, transaction_time, is_fraud
  FROM pannotated WHERE len(reasons) = 0)
"""

READ_SALES_FEED_SQL = """
SELECT transaction_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN CAST(CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d')
                      ELSE try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS DATE) END AS order_date,
  customer_id, customer_name, age, gender, city, product_id, product_name, category, brand, price,
  store_id, store_name, region, quantity, discount, src_file, src_line, delivered_at
FROM sales_feed
"""

CONFORM_SALES_TYPES_SQL = f"WITH {SALES_LINES_CTE} SELECT src_file, src_line, column_name, problem FROM problems"

SALES_KEY_CHECK_SQL = f"WITH {SALES_LINES_CTE} SELECT transaction_id, lines, problem FROM key_check"

SALES_QUARANTINE_SQL = f"""WITH {SALES_LINES_CTE},
reasons AS (
  SELECT src_file, src_line, column_name || ':' || problem AS reason FROM problems
  UNION ALL
  SELECT l.src_file, l.src_line, 'transaction_id:' || k.problem FROM lines l
  JOIN key_check k ON l.transaction_id = k.transaction_id OR (l.transaction_id IS NULL AND k.transaction_id IS NULL))
SELECT r.src_file, r.src_line, any_value(l.transaction_id) AS transaction_id,
       list_sort(list_distinct(list(r.reason))) AS reasons
FROM reasons r JOIN lines l USING (src_file, src_line)
GROUP BY r.src_file, r.src_line
"""

DIM_CUSTOMER_SQL = f"""WITH {SALES_LINES_CTE}
SELECT customer_id, customer_name AS name, age, gender, city FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) AS rn FROM valid)
WHERE rn = 1
"""

DIM_PRODUCT_SQL = f"""WITH {SALES_LINES_CTE}
SELECT product_id, product_name, category, brand, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY src_file, src_line) AS rn FROM valid)
WHERE rn = 1
"""

DIM_STORE_SQL = f"""WITH {SALES_LINES_CTE}
SELECT store_id, store_name, region, city FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY src_file, src_line) AS rn FROM valid)
WHERE rn = 1
"""

DIM_DATE_SQL = f"WITH {SALES_LINES_CTE} SELECT * FROM dim_date"

FACT_SALES_SQL = f"WITH {SALES_LINES_CTE} SELECT * FROM fact_sales"

LINE_REVENUE_SQL = f"""WITH {SALES_LINES_CTE}
SELECT transaction_id AS sale_id, price, quantity, discount,
       CAST(price * quantity AS DECIMAL(20,2)) AS gross_revenue,
       CAST(round(CAST(price AS DECIMAL(38,6)) * quantity * (1 - discount), 2) AS DECIMAL(20,2)) AS net_revenue
FROM loadable
"""

FACT_TRANSACTIONS_SQL = f"WITH {PAYMENT_ROWS_CTE} SELECT * FROM fact_transactions"

CONFORM_PAYMENTS_TYPES_SQL = """
WITH prows AS (SELECT DISTINCT * FROM payments_feed)
SELECT transaction_id, transaction_time, received_at, 'customer_id' AS column_name, 'too_long' AS problem
FROM prows WHERE length(customer_id) > 10
UNION ALL
SELECT transaction_id, transaction_time, received_at, 'payment_method', 'too_long'
FROM prows WHERE length(payment_method) > 50
"""

PAYMENTS_KEY_CHECK_SQL = f"WITH {PAYMENT_ROWS_CTE} SELECT transaction_id, rows, problem FROM pkey_check"

PAYMENTS_QUARANTINE_SQL = f"""WITH {PAYMENT_ROWS_CTE}
SELECT transaction_id, customer_id, transaction_time, received_at, reasons FROM pannotated WHERE len(reasons) > 0
"""

REVENUE_OVER_TIME_SQL = f"""WITH {SALES_LINES_CTE}
SELECT d.order_date, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_date d USING (date_id) GROUP BY d.order_date
"""

FRAUD_OVER_TIME_SQL = f"""WITH {PAYMENT_ROWS_CTE}
SELECT CAST(transaction_time AS DATE) AS txn_date, CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count
FROM fact_transactions GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""WITH {SALES_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_id) AS INTEGER) AS rank,
       product_id, total_revenue
FROM (SELECT product_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue FROM fact_sales GROUP BY product_id)
ORDER BY rank LIMIT 10
"""

CUSTOMER_SPEND_FREQUENCY_SQL = f"""WITH {SALES_LINES_CTE}
SELECT customer_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_spent, CAST(count(*) AS BIGINT) AS frequency
FROM fact_sales GROUP BY customer_id
"""

CUSTOMER_REVENUE_QUANTITY_SQL = f"""WITH {SALES_LINES_CTE}
SELECT customer_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY customer_id
"""

CUSTOMER_PRICE_QUANTITY_SQL = """
SELECT customer_id, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS sum_price,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT * FROM sales_feed) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

NEXT_IDS_SQL = f"""WITH {SALES_LINES_CTE}, {PAYMENT_ROWS_CTE}
SELECT 'fact_sales' AS table_name, CAST(coalesce(max(sale_id), 10000) + 1 AS BIGINT) AS next_id FROM fact_sales
UNION ALL
SELECT 'fact_transactions', CAST(coalesce(max(transaction_id), 1000) + 1 AS BIGINT) FROM fact_transactions
"""

BASKET_MATRIX_SQL = f"""WITH {SALES_LINES_CTE}
SELECT customer_id, product_id, avg(quantity) AS mean_quantity
FROM fact_sales WHERE quantity IS NOT NULL GROUP BY customer_id, product_id
"""

# Live batches: distinct live rows, unknown keys, and per-batch decisions.
LIVE_CTE = f"""{SALES_LINES_CTE},
dim_customer AS (SELECT DISTINCT customer_id FROM valid),
dim_product AS (SELECT DISTINCT product_id FROM valid),
dim_store AS (SELECT DISTINCT store_id FROM valid),
live AS (SELECT DISTINCT * FROM live_sales),
fk AS (
  SELECT batch_id, batch_seq, 'product_id' AS column_name, product_id AS missing_key FROM live
  WHERE product_id NOT IN (SELECT product_id FROM dim_product)
  UNION ALL SELECT batch_id, batch_seq, 'customer_id', customer_id FROM live
  WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
  UNION ALL SELECT batch_id, batch_seq, 'store_id', store_id FROM live
  WHERE store_id NOT IN (SELECT store_id FROM dim_store)),
batches AS (
  SELECT batch_id, CAST(count(*) AS INTEGER) AS rows,
         CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fk WHERE fk.batch_id = live.batch_id
                                              AND fk.batch_seq = live.batch_seq)) AS INTEGER) AS bad_rows
  FROM live GROUP BY batch_id),
ext_dates AS (
  SELECT * FROM dim_date
  UNION ALL
  SELECT CAST((SELECT max(date_id) FROM dim_date) + dense_rank() OVER (ORDER BY order_date) AS INTEGER),
         order_date, CAST(day(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER),
         CAST(year(order_date) AS INTEGER), dayname(order_date)
  FROM (SELECT DISTINCT order_date FROM live WHERE order_date NOT IN (SELECT order_date FROM dim_date)))
"""

LIVE_SALES_FOREIGN_KEY_CHECK_SQL = f"WITH {LIVE_CTE} SELECT * FROM fk"

LIVE_BATCH_CHECK_SQL = f"WITH {LIVE_CTE} SELECT batch_id, rows, bad_rows, bad_rows = 0 AS accepted FROM batches"

EXTEND_DIM_DATE_SQL = f"WITH {LIVE_CTE} SELECT * FROM ext_dates"

APPEND_SALES_WITH_IDS_SQL = f"""WITH {LIVE_CTE}
SELECT CAST((SELECT coalesce(max(sale_id), 10000) + 1 FROM fact_sales)
            + row_number() OVER (ORDER BY l.batch_id, l.batch_seq) - 1 AS BIGINT) AS sale_id,
       l.product_id, l.customer_id, l.store_id, d.date_id, l.quantity, l.revenue, l.discount
FROM live l JOIN ext_dates d USING (order_date)
WHERE l.batch_id IN (SELECT batch_id FROM batches WHERE bad_rows = 0)
"""

APPEND_PAYMENTS_WITH_IDS_SQL = f"""WITH {LIVE_CTE}, {PAYMENT_ROWS_CTE}
SELECT CAST((SELECT coalesce(max(transaction_id), 1000) + 1 FROM fact_transactions)
            + row_number() OVER (ORDER BY p.batch_id, p.batch_seq) - 1 AS BIGINT) AS transaction_id,
       p.customer_id, p.amount, p.payment_method, p.transaction_time, p.is_fraud
FROM (SELECT DISTINCT * FROM live_payments) p
WHERE p.batch_id IN (SELECT batch_id FROM batches WHERE bad_rows = 0)
"""

SEED_DIM_PRODUCT_SQL = f"""WITH {SALES_LINES_CTE},
dimp AS (
  SELECT product_id, product_name, category, brand, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY src_file, src_line) AS rn FROM valid)
  WHERE rn = 1)
SELECT * FROM dimp
UNION ALL
SELECT product_id, product_name, category, brand, list_price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at, product_name, list_price) AS rn
  FROM product_catalog
  WHERE length(product_id) <= 10 AND coalesce(length(product_name) <= 255, true)
    AND coalesce(length(category) <= 255, true) AND coalesce(length(brand) <= 255, true)
    AND product_id NOT IN (SELECT product_id FROM dimp))
WHERE rn = 1
"""

# Product moments over a basket (customer_id, product_id, x); `defined` has variance.
def _moments_cte(basket_sql: str) -> str:
    return f"""
basket AS ({basket_sql}),
nn AS (SELECT CAST(count(DISTINCT customer_id) AS DOUBLE) AS n FROM basket),
m AS (SELECT product_id, sum(x) AS s1, sum(x * x) AS s2, count(*) AS cells, min(x) AS lo, max(x) AS hi
      FROM basket GROUP BY product_id),
md AS (SELECT m.*, sqrt(greatest(s2 - s1 * s1 / n, 0)) AS sd, n FROM m, nn
       WHERE NOT ((cells = n AND lo = hi) OR (lo = 0 AND hi = 0))),
co AS (SELECT a.product_id AS p, b.product_id AS q, sum(a.x * b.x) AS sxy
       FROM basket a JOIN basket b USING (customer_id) WHERE a.product_id <> b.product_id GROUP BY ALL)
"""


_FACT_BASKET = ("SELECT customer_id, product_id, avg(quantity) AS x FROM fact_sales "
                "WHERE quantity IS NOT NULL GROUP BY customer_id, product_id")

PRODUCT_CORRELATION_SQL = f"""WITH {SALES_LINES_CTE}, {_moments_cte(_FACT_BASKET)}
SELECT p AS product_id, q AS other_id, (sxy - x.s1 * y.s1 / x.n) / (x.sd * y.sd) AS score
FROM co JOIN md x ON x.product_id = p JOIN md y ON y.product_id = q
WHERE x.sd > 0 AND y.sd > 0
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {SALES_LINES_CTE}, {_moments_cte(_FACT_BASKET)},
scored AS (
  SELECT x.product_id, y.product_id AS recommended_product,
         (coalesce(co.sxy, 0) - x.s1 * y.s1 / x.n) / (x.sd * y.sd) AS score
  FROM md x JOIN md y ON x.product_id <> y.product_id
  LEFT JOIN co ON co.p = x.product_id AND co.q = y.product_id
  WHERE x.sd > 0 AND y.sd > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, recommended_product) AS rank
  FROM scored)
SELECT product_id, recommended_product, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
"""

_LINE_BASKET = ("SELECT customer_id, product_id, avg(quantity) AS x FROM (SELECT DISTINCT * FROM sales_feed) "
                "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL "
                "GROUP BY customer_id, product_id")

SIMILAR_PRODUCTS_SQL = f"""WITH {_moments_cte(_LINE_BASKET)},
target AS (SELECT min(product_id) AS t FROM basket),
scored AS (
  SELECT y.product_id,
         CASE WHEN y.product_id = x.product_id THEN 1.0
              ELSE (coalesce(co.sxy, 0) - x.s1 * y.s1 / x.n) / (x.sd * y.sd) END AS score
  FROM md x JOIN md y ON true
  LEFT JOIN co ON co.p = x.product_id AND co.q = y.product_id
  WHERE x.product_id = (SELECT t FROM target) AND x.sd > 0 AND y.sd > 0)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scored ORDER BY rank LIMIT 5
"""

BUILD_WAREHOUSE_SQL = f"""WITH {SALES_LINES_CTE}, {PAYMENT_ROWS_CTE}
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS row_count FROM valid
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM valid
UNION ALL SELECT 'dim_store', count(DISTINCT store_id) FROM valid
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'sales_quarantine', (SELECT count(*) FROM lines) - (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'payments_quarantine', count(*) FROM pannotated WHERE len(reasons) > 0
"""

# Live rows of accepted batches, as the streams append them.
_ACCEPTED_LIVE = "accepted AS (SELECT * FROM live WHERE batch_id IN (SELECT batch_id FROM batches WHERE bad_rows = 0))"

STREAM_REVENUE_SQL = f"""WITH {LIVE_CTE}, {_ACCEPTED_LIVE},
all_rev AS (
  SELECT d.order_date, f.revenue FROM fact_sales f JOIN dim_date d USING (date_id)
  UNION ALL SELECT order_date, revenue FROM accepted)
SELECT order_date, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue FROM all_rev GROUP BY order_date
"""

STREAM_TOP_PRODUCTS_SQL = f"""WITH {LIVE_CTE}, {_ACCEPTED_LIVE},
all_rev AS (SELECT product_id, revenue FROM fact_sales UNION ALL SELECT product_id, revenue FROM accepted),
totals AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue FROM all_rev GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_id) AS INTEGER) AS rank,
       product_id, total_revenue
FROM totals ORDER BY rank LIMIT 10
"""

STREAM_FRAUD_SQL = f"""WITH {LIVE_CTE}, {PAYMENT_ROWS_CTE},
live_pay AS (
  SELECT * FROM (SELECT DISTINCT * FROM live_payments)
  WHERE batch_id IN (SELECT batch_id FROM batches WHERE bad_rows = 0)),
all_pay AS (
  SELECT transaction_time, is_fraud FROM fact_transactions
  UNION ALL SELECT transaction_time, is_fraud FROM live_pay)
SELECT CAST(transaction_time AS DATE) AS txn_date,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count
FROM all_pay GROUP BY 1
"""

DAILY_SERIES_SQL = f"""WITH revenue AS ({REVENUE_OVER_TIME_SQL}), frauds AS ({FRAUD_OVER_TIME_SQL}),
axis AS (SELECT coalesce(order_date, txn_date) AS day, total_revenue, fraud_count
         FROM revenue FULL JOIN frauds ON order_date = txn_date)
SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS position, day, total_revenue, fraud_count,
       CAST(sum(coalesce(total_revenue, 0)) OVER (ORDER BY day) AS DECIMAL(20,2)) AS revenue_to_date
FROM axis
"""

SALES_CUBE_SQL = f"""WITH f AS ({FACT_SALES_SQL}), d AS ({DIM_DATE_SQL}), p AS ({DIM_PRODUCT_SQL}), s AS ({DIM_STORE_SQL}),
r AS (SELECT CAST(date_trunc('month', d.order_date) AS DATE) AS month, p.category, s.region,
             f.revenue, f.quantity, f.customer_id
      FROM f JOIN d USING (date_id) JOIN p USING (product_id) JOIN s USING (store_id))
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(region) = 0 AS by_region,
       month, category, region, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS sales, count(DISTINCT customer_id) AS customers
FROM r GROUP BY CUBE (month, category, region)
"""
