"""Reference SQL (DuckDB dialect) for the queries of :mod:`tillroll.plans.analysis`, over the raw tables."""

from tillroll.plans.queries_sql import DIM_PRODUCT_SQL, PAYMENT_ROWS_CTE, SALES_LINES_CTE

PAYMENT_FEATURES_SQL = f"""WITH {SALES_LINES_CTE}, {PAYMENT_ROWS_CTE},
paid AS (
  SELECT t.transaction_id, count(e.transaction_id) AS earlier_payments,
         count(e.transaction_id) FILTER (WHERE e.transaction_time >= t.transaction_time - INTERVAL 24 HOURS) AS payments_24h,
         CAST(sum(e.amount) AS DOUBLE) / nullif(count(e.amount), 0) AS earlier_mean_amount,
         (epoch_us(any_value(t.transaction_time)) - epoch_us(max(e.transaction_time))) / 1000000 AS seconds_since_payment
  FROM fact_transactions t LEFT JOIN fact_transactions e
    ON e.customer_id = t.customer_id AND e.transaction_time < t.transaction_time
  GROUP BY t.transaction_id),
bought AS (
  SELECT t.transaction_id, count(s.sale_id) AS earlier_purchases, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(20,2)) AS earlier_revenue
  FROM fact_transactions t LEFT JOIN (SELECT * FROM fact_sales JOIN dim_date USING (date_id)) s
    ON s.customer_id = t.customer_id AND s.order_date < CAST(t.transaction_time AS DATE)
  GROUP BY t.transaction_id)
SELECT * FROM paid JOIN bought USING (transaction_id)
"""

PRICE_REALISATION_SQL = f"""WITH {SALES_LINES_CTE}, products AS ({DIM_PRODUCT_SQL}),
sold AS (
  SELECT transaction_id, odate, product_id, quantity, CAST(price * quantity AS DECIMAL(20,2)) AS gross,
         CAST(round(CAST(price AS DECIMAL(38,6)) * quantity * (1 - discount), 2) AS DECIMAL(20,2)) AS net
  FROM loadable),
listed AS (
  SELECT s.*, c.list_price, row_number() OVER (PARTITION BY transaction_id ORDER BY c.updated_at DESC NULLS LAST, c.list_price) AS nth
  FROM sold s LEFT JOIN product_catalog c ON c.product_id = s.product_id AND CAST(c.updated_at AS DATE) <= s.odate),
marked AS (
  SELECT *, list_price IS NOT NULL AND gross IS NOT NULL AND net IS NOT NULL AS priced FROM listed WHERE nth = 1)
SELECT CAST(date_trunc('month', odate) AS DATE) AS month, category, count(*) AS sales, count(*) FILTER (WHERE priced) AS priced_sales,
       CAST(coalesce(sum(list_price * quantity) FILTER (WHERE priced), 0) AS DECIMAL(20,2)) AS list_value,
       CAST(coalesce(sum(gross) FILTER (WHERE priced), 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(coalesce(sum(net) FILTER (WHERE priced), 0) AS DECIMAL(20,2)) AS net_revenue
FROM marked JOIN products USING (product_id) GROUP BY 1, 2
"""


def _cells(table: str, day: str, texts: list[str], numbers: list[str]) -> str:
    """One row per cell of ``table``, with its month."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(date_trunc('month', {day}) AS DATE) AS month, "
        f"CAST({c} AS VARCHAR) AS value, CAST({c if c in numbers else 'NULL'} AS DOUBLE) AS number FROM {table}_dated"
        for c in texts + numbers)


TRAINING_DATA_PROFILE_SQL = f"""WITH {SALES_LINES_CTE}, {PAYMENT_ROWS_CTE},
fact_sales_dated AS (SELECT * FROM fact_sales JOIN (SELECT date_id, order_date FROM dim_date) USING (date_id)),
fact_transactions_dated AS (SELECT * FROM fact_transactions),
cells AS (
  {_cells("fact_sales", "order_date", ["sale_id", "product_id", "customer_id", "store_id", "date_id"], ["quantity", "revenue", "discount"])}
  UNION ALL
  {_cells("fact_transactions", "transaction_time", ["transaction_id", "customer_id", "payment_method", "transaction_time"], ["amount", "is_fraud"])}),
seen AS (SELECT table_name, column_name, value, min(month) AS month, true AS fresh FROM cells WHERE value IS NOT NULL GROUP BY 1, 2, 3),
common AS (
  SELECT table_name, column_name, month, max(n) AS most_common
  FROM (SELECT table_name, column_name, month, value, count(value) AS n FROM cells GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3)
SELECT table_name, column_name, month, count(*) AS rows, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) FILTER (WHERE fresh) AS new_values, any_value(most_common) AS most_common,
       min(number) AS minimum, quantile_disc(number, 0.5) AS median, max(number) AS maximum, avg(number) AS mean
FROM cells LEFT JOIN seen USING (table_name, column_name, value, month) JOIN common USING (table_name, column_name, month)
GROUP BY 1, 2, 3
"""
