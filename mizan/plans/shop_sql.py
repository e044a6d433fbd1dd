"""Reference SQL (DuckDB dialect) stating what the shop jobs return.

Each constant computes one report straight from the raw ``order_lines``
view with plain SQL, independent of the Spark code path; the tests run both
and compare. ``CLEAN_LINES`` is the shared cleaning step: strict order-date
formats, plain signed decimals for measures, bad dates dropped.
"""

CLEAN_LINES = r"""
lines AS (
  SELECT
    order_id, customer_id, customer_name, product_name AS product, category, region,
    order_status, payment_method, refund_reason, traffic_source, campaign,
    file_name, line_no, landed_at,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(order_date, '%Y-%m-%d')
      WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(order_date, '%m/%d/%Y')
    END AS order_ts,
    CASE WHEN regexp_full_match(total_price, '-?[0-9]+(\.[0-9]+)?')
      THEN CAST(total_price AS DECIMAL(18,4)) ELSE 0 END AS total,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?')
      THEN CAST(quantity AS DECIMAL(18,4)) ELSE 0 END AS quantity,
    CASE WHEN regexp_full_match(ad_spend, '-?[0-9]+(\.[0-9]+)?')
      THEN CAST(ad_spend AS DECIMAL(18,4)) ELSE 0 END AS ad_spend,
    CASE WHEN regexp_full_match(stock, '-?[0-9]+(\.[0-9]+)?')
      THEN CAST(stock AS DECIMAL(18,4)) END AS stock
  FROM order_lines
),
sales AS (SELECT * FROM lines WHERE order_ts IS NOT NULL)
"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_LINES + body


MONTHLY_REVENUE_SQL = _with("""
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(round(sum(total), 2) AS DOUBLE) AS revenue
FROM sales GROUP BY 1 ORDER BY 1
""")

MONTHLY_ORDERS_SQL = _with("""
SELECT strftime(order_ts, '%Y-%m') AS month, count(DISTINCT order_id) AS orders
FROM sales GROUP BY 1 ORDER BY 1
""")

TOP_PRODUCTS_SQL = _with("""
SELECT product AS product_name, CAST(round(sum(total), 2) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS DOUBLE) AS units_sold
FROM sales WHERE product IS NOT NULL GROUP BY 1
ORDER BY revenue DESC, product_name LIMIT 10
""")

CATEGORY_BREAKDOWN_SQL = _with("""
SELECT category, CAST(round(sum(total), 2) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM sales WHERE category IS NOT NULL GROUP BY 1
""")

REGIONAL_PERFORMANCE_SQL = _with("""
SELECT region, CAST(round(sum(total), 2) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales WHERE region IS NOT NULL GROUP BY 1
""")

ORDER_STATUS_BREAKDOWN_SQL = _with("""
SELECT coalesce(order_status, 'Unknown') AS status, count(*) AS orders FROM sales GROUP BY 1
""")

PAYMENT_METHOD_BREAKDOWN_SQL = _with("""
SELECT coalesce(payment_method, 'Unknown') AS payment_method, count(*) AS orders FROM sales GROUP BY 1
""")

TOP_REFUND_REASONS_SQL = _with("""
SELECT refund_reason, count(*) AS count FROM sales WHERE refund_reason IS NOT NULL
GROUP BY 1 ORDER BY count DESC, refund_reason LIMIT 10
""")

TRAFFIC_SOURCE_PERFORMANCE_SQL = _with("""
SELECT traffic_source AS source, CAST(round(sum(total), 2) AS DOUBLE) AS revenue
FROM sales WHERE traffic_source IS NOT NULL GROUP BY 1
""")

CAMPAIGN_ROAS_SQL = _with("""
, per AS (
  SELECT campaign, round(sum(total), 2) AS rev, round(sum(ad_spend), 2) AS spend
  FROM sales WHERE campaign IS NOT NULL GROUP BY 1)
SELECT campaign, CAST(rev AS DOUBLE) AS revenue, CAST(spend AS DOUBLE) AS ad_spend,
       CASE WHEN spend > 0 THEN CAST(round(CAST(rev AS DECIMAL(24,4)) / spend, 2) AS DOUBLE) END AS roas
FROM per
""")

SHARE_OF_TOTAL_SQL = _with("""
, per AS (SELECT category, round(sum(total), 2) AS rev FROM sales
          WHERE category IS NOT NULL GROUP BY 1)
SELECT category, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN (SELECT sum(rev) FROM per) <> 0
            THEN CAST(round(rev * 100 / (SELECT sum(rev) FROM per), 2) AS DOUBLE) END AS share_pct
FROM per
""")

CATEGORY_MONTHLY_REVENUE_SQL = _with("""
SELECT category, strftime(order_ts, '%Y-%m') AS month, CAST(round(sum(total), 2) AS DOUBLE) AS revenue
FROM sales WHERE category IS NOT NULL GROUP BY 1, 2
""")

CUSTOMER_STATS_SQL = _with("""
SELECT customer_id, CAST(round(sum(total), 2) AS DOUBLE) AS total_spent,
       count(DISTINCT order_id) AS order_count, min(order_ts) AS first_order, max(order_ts) AS last_order
FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
""")

TOP_CUSTOMERS_SQL = _with("""
SELECT customer_id, arg_min(customer_name, (landed_at, file_name, line_no)) AS customer_name,
       CAST(round(sum(total), 2) AS DOUBLE) AS total_spent, count(DISTINCT order_id) AS order_count,
       CAST(min(order_ts) AS DATE) AS first_order, CAST(max(order_ts) AS DATE) AS last_order
FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
ORDER BY total_spent DESC, customer_id LIMIT 10
""")

RFM_CUSTOMERS_SQL = _with("""
, mx AS (SELECT max(order_ts) AS max_ts FROM sales),
per AS (
  SELECT customer_id, max(order_ts) AS last_ts, count(DISTINCT order_id) AS frequency,
         round(sum(total), 2) AS monetary
  FROM sales WHERE customer_id IS NOT NULL GROUP BY 1),
scored AS (
  SELECT customer_id,
         CAST(floor((epoch_us(max_ts) - epoch_us(last_ts)) / 86400000000) + 1 AS BIGINT) AS recency,
         frequency, CAST(monetary AS DOUBLE) AS monetary
  FROM per, mx)
SELECT *, CASE WHEN recency <= 30 AND frequency >= 2 THEN 'loyal_high_value'
               WHEN recency > 60 THEN 'at_risk' ELSE 'regular' END AS segment
FROM scored
""")

MEDIAN_PURCHASE_GAP_SQL = _with("""
, days AS (SELECT DISTINCT customer_id, CAST(order_ts AS DATE) AS day FROM sales
           WHERE customer_id IS NOT NULL),
gaps AS (SELECT date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
         FROM days)
SELECT coalesce(CAST(median(gap) AS DOUBLE), 30.0) AS median_gap_days FROM gaps WHERE gap IS NOT NULL
""")

KPI_SUMMARY_SQL = _with("""
, mx AS (SELECT max(order_ts) AS max_ts FROM sales),
cust AS (SELECT customer_id, count(DISTINCT order_id) AS n, max(order_ts) AS last_ts
         FROM sales WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeaters,
             count(*) FILTER (WHERE last_ts >= max_ts - INTERVAL 30 DAY) AS active
      FROM cust, mx),
g AS (SELECT CAST(min(order_ts) AS DATE) AS start_date, CAST(max(order_ts) AS DATE) AS end_date,
             round(sum(total), 2) AS revenue, count(DISTINCT order_id) AS orders,
             count(DISTINCT product) AS products,
             sum(quantity) FILTER (WHERE order_id IS NOT NULL) AS items
      FROM sales)
SELECT start_date, end_date, CAST(revenue AS DOUBLE) AS total_revenue, orders AS total_orders,
       customers AS total_customers, products AS total_products,
       CASE WHEN orders > 0 THEN CAST(round(CAST(revenue AS DECIMAL(24,4)) / orders, 2) AS DOUBLE) ELSE 0 END AS avg_order_value,
       CASE WHEN orders > 0 THEN CAST(round(CAST(items AS DECIMAL(24,4)) / orders, 2) AS DOUBLE) ELSE 0 END AS avg_items_per_order,
       CASE WHEN customers > 0 THEN CAST(round(CAST(repeaters AS DECIMAL(24,4)) * 100 / customers, 1) AS DOUBLE) ELSE 0 END AS repeat_customer_rate,
       CASE WHEN customers > 0 THEN CAST(round(CAST(customers - active AS DECIMAL(24,4)) * 100 / customers, 1) AS DOUBLE) ELSE 0 END AS churn_rate,
       active AS active_customers, customers - active AS inactive_customers
FROM g, c
""")

_BASKETS = """
, items AS (SELECT DISTINCT order_id, product FROM sales
            WHERE order_id IS NOT NULL AND product IS NOT NULL),
n_baskets AS (SELECT count(DISTINCT order_id) AS n FROM items),
counts AS (SELECT product, count(*) AS bought_count FROM items GROUP BY 1),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS count
          FROM items a JOIN items b ON a.order_id = b.order_id
           AND CAST(a.product AS BLOB) < CAST(b.product AS BLOB)
          GROUP BY 1, 2)
"""

BASKET_SUMMARY_SQL = _with(_BASKETS + """
, sizes AS (SELECT order_id, count(*) AS k FROM items GROUP BY 1)
SELECT count(*) AS orders_analyzed, count(*) FILTER (WHERE k >= 2) AS multi_item_orders FROM sizes
""")

PRODUCT_ORDER_COUNTS_SQL = _with(_BASKETS + "SELECT product, bought_count FROM counts")

PRODUCT_PAIR_COUNTS_SQL = _with(_BASKETS + "SELECT product_a, product_b, count FROM pairs")

ASSOCIATION_RULES_SQL = _with(_BASKETS + """
SELECT p.product_a, p.product_b, p.count,
       round(p.count / n, 4) AS support,
       round(p.count / ca.bought_count, 3) AS confidence,
       round(p.count * n / (ca.bought_count * cb.bought_count), 2) AS lift
FROM pairs p JOIN counts ca ON ca.product = p.product_a JOIN counts cb ON cb.product = p.product_b,
     n_baskets
WHERE p.count >= 2
ORDER BY lift DESC, count DESC, CAST(p.product_a AS BLOB), CAST(p.product_b AS BLOB) LIMIT 25
""")

PRODUCT_RECOMMENDATIONS_SQL = _with(_BASKETS + """
, top AS (SELECT product, bought_count FROM counts
          ORDER BY bought_count DESC, CAST(product AS BLOB) LIMIT 12),
both_ways AS (SELECT product_a AS product, product_b AS recommended, count FROM pairs WHERE count >= 2
              UNION ALL
              SELECT product_b, product_a, count FROM pairs WHERE count >= 2),
ranked AS (SELECT t.product, t.bought_count, w.recommended, w.count,
                  row_number() OVER (PARTITION BY t.product
                                     ORDER BY w.count DESC, CAST(w.recommended AS BLOB)) AS rank
           FROM top t JOIN both_ways w ON w.product = t.product)
SELECT product, bought_count, CAST(rank AS INTEGER) AS rank, recommended, count,
       round(count / bought_count, 3) AS confidence
FROM ranked WHERE rank <= 4
""")

_SIGNALS = """
, b AS (SELECT min(order_ts) AS t0, max(order_ts) AS t1,
               floor((epoch_us(max(order_ts)) - epoch_us(min(order_ts))) / 86400000000) AS days
        FROM sales),
per AS (
  SELECT product, sum(quantity) AS units, round(sum(total), 2) AS revenue,
         greatest(any_value(days), 1) AS span_days,
         coalesce(sum(quantity) FILTER (WHERE 3 * (epoch_us(order_ts) - epoch_us(t0)) <= epoch_us(t1) - epoch_us(t0)), 0) AS e,
         coalesce(sum(quantity) FILTER (WHERE 3 * (epoch_us(t1) - epoch_us(order_ts)) <= epoch_us(t1) - epoch_us(t0)), 0) AS l,
         arg_max(stock, (landed_at, file_name, line_no)) FILTER (WHERE stock IS NOT NULL) AS stock_on_hand,
         any_value(t1 > t0) AS moving
  FROM sales, b WHERE product IS NOT NULL GROUP BY product),
sig AS (
  SELECT product, CAST(units AS DOUBLE) AS units, CAST(revenue AS DOUBLE) AS revenue,
         CAST(span_days AS BIGINT) AS span_days,
         round(CAST(units AS DECIMAL(24,4)) / span_days, 3) AS vel,
         CASE WHEN NOT moving THEN 0.0
              WHEN e > 0 THEN CAST(round(CAST(l - e AS DECIMAL(24,4)) * 100 / e, 1) AS DOUBLE)
              WHEN l > 0 THEN 100.0 ELSE 0.0 END AS momentum_pct,
         stock_on_hand
  FROM per),
cov AS (
  SELECT *, CAST(vel AS DOUBLE) AS velocity,
         CASE WHEN vel > 0 AND stock_on_hand IS NOT NULL
              THEN CAST(round(CAST(stock_on_hand AS DECIMAL(24,4)) / vel, 1) AS DOUBLE) END AS days_of_cover
  FROM sig)
"""

PRODUCT_VELOCITY_SQL = _with(_SIGNALS + "SELECT product, units, revenue, velocity, span_days FROM cov")

DEMAND_MOMENTUM_SQL = _with(_SIGNALS + "SELECT product, momentum_pct FROM cov")

STOCK_COVER_SQL = _with(_SIGNALS + """
SELECT product, CAST(stock_on_hand AS DOUBLE) AS stock_on_hand, days_of_cover FROM cov
""")

FAST_MOVERS_SQL = _with(_SIGNALS + """
, top AS (SELECT *, row_number() OVER (ORDER BY velocity DESC, CAST(product AS BLOB)) AS pos
          FROM cov ORDER BY velocity DESC, CAST(product AS BLOB) LIMIT 10)
SELECT product, round(units, 2) AS units, round(revenue, 2) AS revenue, round(velocity, 2) AS velocity,
       round(momentum_pct, 2) AS momentum_pct, round(CAST(stock_on_hand AS DOUBLE), 2) AS stock_on_hand,
       round(days_of_cover, 2) AS days_of_cover, pos <= 5 AS is_fast_mover
FROM top
""")

SLOW_MOVERS_SQL = _with(_SIGNALS + """
, low AS (SELECT * FROM cov WHERE units > 0 ORDER BY velocity, CAST(product AS BLOB) LIMIT 10)
SELECT product, round(units, 2) AS units, round(revenue, 2) AS revenue, round(velocity, 2) AS velocity,
       round(momentum_pct, 2) AS momentum_pct, round(CAST(stock_on_hand AS DOUBLE), 2) AS stock_on_hand,
       round(days_of_cover, 2) AS days_of_cover
FROM low
""")

STOCKOUT_RISK_SQL = _with(_SIGNALS + """
SELECT product, CAST(stock_on_hand AS DOUBLE) AS stock_on_hand, velocity, days_of_cover,
       CASE WHEN days_of_cover <= 7 THEN 'critical' ELSE 'medium' END AS risk
FROM cov WHERE days_of_cover <= 21 ORDER BY days_of_cover, CAST(product AS BLOB) LIMIT 10
""")

RESTOCK_PRIORITY_SQL = _with(_SIGNALS + """
, hot AS (SELECT * FROM cov WHERE velocity > 0 AND momentum_pct >= 10
          ORDER BY velocity DESC, momentum_pct DESC, CAST(product AS BLOB) LIMIT 10)
SELECT product, round(velocity, 2) AS velocity, round(momentum_pct, 1) AS momentum_pct, 'restock' AS risk
FROM hot
""")


CLEAN_ORDER_DATES_SQL = _with("""
SELECT DISTINCT file_name, line_no, order_ts, order_ts IS NOT NULL AS kept FROM lines
""")

COERCE_MEASURES_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, quantity, total_price, discount, ad_spend, unit_price
           FROM order_lines)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.[0-9]+)?') THEN CAST(quantity AS DECIMAL(18,4)) ELSE 0 END AS quantity,
  CASE WHEN regexp_full_match(total_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(total_price AS DECIMAL(18,4)) ELSE 0 END AS total,
  CASE WHEN regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount AS DECIMAL(18,4)) ELSE 0 END AS discount_amount,
  CASE WHEN regexp_full_match(ad_spend, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ad_spend AS DECIMAL(18,4)) ELSE 0 END AS ad_spend,
  CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.[0-9]+)?') THEN CAST(unit_price AS DECIMAL(18,4)) END AS unit_price
FROM l
"""

REVENUE_RESTATEMENT_SQL = _with("""
, landed AS (SELECT strftime(order_ts, '%Y-%m') AS month, strftime(landed_at, '%Y-%m') AS as_of, sum(total) AS added
             FROM sales GROUP BY 1, 2),
known AS (SELECT a.month, a.as_of, any_value(a.added) AS added,
                 sum(b.added) FILTER (WHERE a.as_of IS NOT DISTINCT FROM b.as_of OR b.as_of IS NULL OR b.as_of < a.as_of)
                   AS known,
                 sum(b.added) AS whole
          FROM landed a JOIN landed b USING (month) GROUP BY 1, 2)
SELECT month, as_of, CAST(round(added, 2) AS DOUBLE) AS added, CAST(round(known, 2) AS DOUBLE) AS known,
       CASE WHEN whole <> 0 THEN round(known * 100 / whole, 2) END AS known_pct
FROM known
""")

COHORT_RETENTION_SQL = _with("""
, won AS (SELECT customer_id, date_trunc('month', min(order_ts)) AS won FROM sales
          WHERE customer_id IS NOT NULL GROUP BY 1),
grid AS (SELECT won, count(*) AS cohort_size,
                unnest(range(0, datediff('month', won, (SELECT max(order_ts) FROM sales)) + 1)) AS months_since
         FROM won GROUP BY won),
bought AS (SELECT won, datediff('month', won, order_ts) AS months_since,
                  count(DISTINCT customer_id) AS active, sum(total) AS revenue
           FROM sales JOIN won USING (customer_id) GROUP BY 1, 2)
SELECT strftime(won, '%Y-%m') AS cohort, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       coalesce(active, 0) AS active_customers, round(coalesce(active, 0) * 100 / cohort_size, 1) AS retention_pct,
       CAST(round(coalesce(revenue, 0), 2) AS DOUBLE) AS revenue
FROM grid LEFT JOIN bought USING (won, months_since)
""")

PRODUCT_PAIR_COUNTS_BY_MONTH_SQL = _with("""
, orders AS (SELECT order_id, strftime(min(order_ts), '%Y-%m') AS month FROM sales
             WHERE order_id IS NOT NULL GROUP BY 1),
bought AS (SELECT DISTINCT order_id, product FROM sales WHERE order_id IS NOT NULL AND product IS NOT NULL)
SELECT month, a.product AS product_a, b.product AS product_b, count(*) AS count
FROM bought a JOIN bought b ON a.order_id = b.order_id AND CAST(a.product AS BLOB) < CAST(b.product AS BLOB)
     JOIN orders o ON o.order_id = a.order_id
GROUP BY ALL
""")

CUSTOMER_RECOMMENDATIONS_SQL = _with(_BASKETS + """,
owned AS (SELECT DISTINCT customer_id, product FROM sales WHERE customer_id IS NOT NULL AND product IS NOT NULL),
partners AS (SELECT product_a AS product, product_b AS recommended, count FROM pairs WHERE count >= 2 UNION ALL
             SELECT product_b, product_a, count FROM pairs WHERE count >= 2),
scores AS (SELECT customer_id, recommended, sum(count) AS score FROM owned JOIN partners USING (product) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, CAST(recommended AS BLOB)) AS rank
           FROM scores s WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer_id = s.customer_id AND o.product = s.recommended))
SELECT customer_id, CAST(rank AS INTEGER) AS rank, recommended, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= 4
""")

NEXT_ORDER_PRODUCTS_SQL = _with("""
, orders AS (SELECT customer_id, order_id, min(order_ts) AS ts FROM sales
             WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL),
chain AS (SELECT *, lead(order_id) OVER w AS next_id, datediff('day', ts, lead(ts) OVER w) AS days
          FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY ts, CAST(order_id AS BLOB))),
items AS (SELECT DISTINCT customer_id, order_id, product FROM sales WHERE product IS NOT NULL),
followed AS (SELECT * FROM chain JOIN items USING (customer_id, order_id) WHERE next_id IS NOT NULL),
chances AS (SELECT product, count(*) AS chances FROM followed GROUP BY 1)
SELECT f.product, n.product AS next_product, count(*) AS count, count(*) / any_value(chances) AS share, median(days) AS median_days
FROM followed f JOIN items n ON n.customer_id = f.customer_id AND n.order_id = f.next_id JOIN chances c ON c.product = f.product
GROUP BY 1, 2 HAVING count(*) >= 2
""")

ACQUISITION_PAYBACK_SQL = _with("""
, firsts AS (SELECT customer_id, order_ts AS won_at, traffic_source, campaign FROM sales WHERE customer_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, landed_at, file_name, line_no) = 1),
named AS (SELECT customer_id, won_at, unnest([{'basis': 'traffic_source', 'name': traffic_source},
                                              {'basis': 'campaign', 'name': campaign}], recursive := true)
          FROM firsts WHERE won_at <= (SELECT max(order_ts) FROM sales) - INTERVAL 90 DAY),
sums AS (SELECT basis, name, count(DISTINCT customer_id) AS new_customers,
                CAST(round(coalesce(sum(s.ad_spend) FILTER (CAST(order_ts AS DATE) = CAST(won_at AS DATE)), 0), 2) AS DOUBLE) AS ad_spend,
                CAST(round(sum(s.total) FILTER (order_ts < won_at + INTERVAL 90 DAY), 2) AS DOUBLE) AS revenue_90d
         FROM named JOIN sales s USING (customer_id) WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN ad_spend > 0 THEN revenue_90d / ad_spend END AS payback FROM sums
""")
