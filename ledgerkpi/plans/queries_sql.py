"""Reference SQL of the queries, for DuckDB over the delivered tables.

Each constant states, in plain SQL over views named like the stored tables
(``customer_feed``, ``order_feed``, ``payment_feed``, ``kpi_targets``,
``investigation_reviews``, ``load_runs``), what the query of the same name
returns. The tests run both and compare. Where the Spark plan uses a rewrite
(multiplicities instead of a fan-out join, min/max instead of a distinct
count), the SQL states the plain definition, so the two check each other.
"""

from __future__ import annotations


def _blank(c: str) -> str:
    return f"(CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END)"


def _label(c: str) -> str:
    return f"nullif(lower(trim({c})), '')"


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast({c} AS DATE) END)")


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS INTEGER) END)"


def _dec(c: str, t: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({c} AS {t}) END)"


def _money(c: str) -> str:
    return _dec(c, "DECIMAL(12,2)")


def _rate(c: str) -> str:
    return _dec(c, "DECIMAL(5,4)")


def _pct(hits: str, total: str) -> str:
    return (f"(CASE WHEN ({total}) > 0 THEN CAST(CAST((20000 * ({hits}) + ({total})) // (2 * ({total})) "
            f"AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) END)")


def _latest(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC, line_no DESC) = 1"


def _orders_typed(label) -> str:
    return (f"SELECT order_id, customer_id, {_date('order_date')} AS order_date, "
            f"{label('product_category')} AS product_category, {_int('quantity')} AS quantity, "
            f"{_money('order_amount')} AS order_amount, {_money('discount_amount')} AS discount_amount, "
            f"{label('status')} AS status, batch_id, line_no FROM order_feed")


def _payments_typed(label) -> str:
    return (f"SELECT payment_id, order_id, {_date('payment_date')} AS payment_date, "
            f"{label('payment_method')} AS payment_method, {label('payment_status')} AS payment_status, "
            f"{_money('payment_amount')} AS payment_amount, batch_id, line_no FROM payment_feed")


def _customers_typed(label) -> str:
    return (f"SELECT customer_id, {label('region')} AS region, {label('segment')} AS segment, "
            f"{_date('signup_date')} AS signup_date, batch_id, line_no FROM customer_feed")


_TARGETS_TYPED = (f"SELECT {_date('metric_date')} AS metric_date, {_money('target_revenue')} AS target_revenue, "
                  f"{_rate('target_payment_success_rate')} AS target_payment_success_rate, "
                  f"{_int('target_order_count')} AS target_order_count, batch_id, line_no FROM kpi_targets")

_NOT_CANCELLED = "status IS NOT NULL AND status <> 'cancelled'"

# Shared views: staged rows (so_rows...), current staged records (so, sp, sc),
# current targets per day (st), ledger-typed current records (lo, lp, lt),
# order values (ov), payment rollup (pr), daily KPIs (dk), ledger KPIs (ldk),
# dated ledger issues (qid).
_PRELUDE = f"""WITH
so_rows AS ({_orders_typed(_label)}),
sp_rows AS ({_payments_typed(_label)}),
sc_rows AS ({_customers_typed(_label)}),
st_rows AS ({_TARGETS_TYPED}),
so AS (SELECT * FROM so_rows {_latest('order_id')}),
sp AS (SELECT * FROM sp_rows {_latest('payment_id')}),
sc AS (SELECT * FROM sc_rows {_latest('customer_id')}),
st AS (SELECT * FROM st_rows WHERE metric_date IS NOT NULL {_latest('metric_date')}),
lo AS (SELECT * FROM ({_orders_typed(_blank)}) {_latest('order_id')}),
lp AS (SELECT * FROM ({_payments_typed(_blank)}) {_latest('payment_id')}),
lt AS (SELECT * FROM ({_TARGETS_TYPED.replace('FROM kpi_targets', 'FROM (SELECT * FROM kpi_targets ' + _latest('metric_date') + ')')})
       WHERE metric_date IS NOT NULL {_latest('metric_date')}),
ov AS (SELECT order_date, order_id, customer_id, order_amount - discount_amount AS net_revenue,
              product_category FROM so WHERE {_NOT_CANCELLED}),
pr AS (SELECT order_id, bool_or(payment_status = 'success') AS paid_success FROM sp GROUP BY order_id),
dk AS (SELECT o.order_date, count(*) AS order_count, CAST(sum(o.net_revenue) AS DECIMAL(38,2)) AS net_revenue,
              {_pct("count(*) FILTER (WHERE coalesce(p.paid_success, false))", "count(*)")} AS payment_success_rate
       FROM ov o LEFT JOIN pr p ON p.order_id = o.order_id GROUP BY o.order_date),
ldk AS (SELECT o.order_date,
               count(*) FILTER (WHERE o.{_NOT_CANCELLED.replace(' AND status', ' AND o.status')}) AS order_count,
               CAST(coalesce(sum(o.order_amount - o.discount_amount)
                    FILTER (WHERE o.{_NOT_CANCELLED.replace(' AND status', ' AND o.status')}), 0) AS DECIMAL(38,2)) AS net_revenue,
               {_pct("count(*) FILTER (WHERE p.payment_status = 'success')", "count(*)")} AS payment_success_rate
        FROM lo o LEFT JOIN lp p ON p.order_id = o.order_id GROUP BY o.order_date),
unpaid AS (SELECT o.* FROM lo o WHERE NOT EXISTS (SELECT 1 FROM lp p WHERE p.order_id = o.order_id)),
mism AS (SELECT p.* FROM lp p JOIN lo o ON o.order_id = p.order_id
         WHERE p.payment_amount <> o.order_amount - o.discount_amount),
qid AS (SELECT 'order_without_payment' AS issue_type, order_date AS issue_date, 'order' AS entity_type,
               order_id AS issue_key FROM unpaid
        UNION ALL
        SELECT 'payment_amount_mismatch', payment_date, 'payment', payment_id FROM mism),
tb AS (SELECT k.*, t.target_revenue, t.target_payment_success_rate,
              coalesce(k.net_revenue < t.target_revenue, false) AS revenue_below_target,
              coalesce(k.payment_success_rate < t.target_payment_success_rate * 100, false)
                  AS payment_success_below_target
       FROM ldk k LEFT JOIN lt t ON t.metric_date = k.order_date),
ibd AS (SELECT issue_date, list_sort(list(issue_key)) AS quality_issue_keys FROM qid GROUP BY issue_date),
fnd AS (SELECT b.order_date AS date,
               CASE WHEN i.quality_issue_keys IS NOT NULL THEN 'high' ELSE 'medium' END AS severity,
               list_filter([CASE WHEN b.revenue_below_target THEN 'revenue_below_target' END,
                            CASE WHEN b.payment_success_below_target THEN 'payment_success_below_target' END,
                            CASE WHEN i.quality_issue_keys IS NOT NULL THEN 'data_quality_issue' END],
                           lambda x: x IS NOT NULL) AS reasons,
               b.net_revenue, b.target_revenue, b.payment_success_rate,
               coalesce(i.quality_issue_keys, []::VARCHAR[]) AS quality_issue_keys
        FROM tb b LEFT JOIN ibd i ON i.issue_date IS NOT DISTINCT FROM b.order_date
        WHERE b.revenue_below_target OR b.payment_success_below_target OR i.quality_issue_keys IS NOT NULL),
batches AS (SELECT batch_id FROM customer_feed UNION SELECT batch_id FROM order_feed
            UNION SELECT batch_id FROM payment_feed UNION SELECT batch_id FROM kpi_targets)
"""

STAGE_CUSTOMERS_SQL = _PRELUDE + "SELECT customer_id, region, segment, signup_date, batch_id, line_no FROM sc_rows"
STAGE_ORDERS_SQL = _PRELUDE + "SELECT * FROM so_rows"
STAGE_PAYMENTS_SQL = _PRELUDE + "SELECT * FROM sp_rows"
STAGE_TARGETS_SQL = _PRELUDE + "SELECT * FROM st_rows"
CONFORM_ORDERS_SQL = _orders_typed(_blank)

DUPLICATE_ORDER_SQL = """SELECT 'duplicate_order' AS issue_type, order_id AS issue_key, batch_id
FROM order_feed GROUP BY batch_id, order_id HAVING count(*) > 1"""

ORDER_WITHOUT_CUSTOMER_SQL = _PRELUDE + """SELECT 'order_without_customer' AS issue_type, order_id AS issue_key
FROM so WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_feed)"""

ORDER_WITHOUT_PAYMENT_SQL = _PRELUDE + """SELECT 'order_without_payment' AS issue_type, order_id AS issue_key
FROM so o WHERE NOT EXISTS (SELECT 1 FROM sp p WHERE p.order_id = o.order_id)"""

INVALID_ORDER_STATUS_SQL = _PRELUDE + """SELECT 'invalid_order_status' AS issue_type, order_id AS issue_key
FROM so WHERE status NOT IN ('completed', 'pending', 'cancelled')"""

INVALID_PAYMENT_STATUS_SQL = _PRELUDE + """SELECT 'invalid_payment_status' AS issue_type, payment_id AS issue_key
FROM sp WHERE payment_status NOT IN ('success', 'failed', 'pending')"""

NEGATIVE_ORDER_VALUE_SQL = _PRELUDE + """SELECT 'negative_order_value' AS issue_type, order_id AS issue_key
FROM so WHERE coalesce(order_amount < 0, false) OR coalesce(discount_amount < 0, false)"""

QUALITY_ISSUES_SQL = _PRELUDE + """SELECT 'duplicate_order' AS issue_type, order_id AS issue_key
FROM order_feed GROUP BY batch_id, order_id HAVING count(*) > 1
UNION ALL SELECT 'order_without_customer', order_id FROM so
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_feed)
UNION ALL SELECT 'order_without_payment', order_id FROM so o
  WHERE NOT EXISTS (SELECT 1 FROM sp p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'invalid_order_status', order_id FROM so WHERE status NOT IN ('completed', 'pending', 'cancelled')
UNION ALL SELECT 'invalid_payment_status', payment_id FROM sp
  WHERE payment_status NOT IN ('success', 'failed', 'pending')
UNION ALL SELECT 'negative_order_value', order_id FROM so
  WHERE coalesce(order_amount < 0, false) OR coalesce(discount_amount < 0, false)"""

MISSING_DATES_SQL = _PRELUDE + """SELECT CAST(d AS DATE) AS order_date
FROM (SELECT min(order_date) lo, max(order_date) hi FROM so) b,
     unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE b.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT order_date FROM so WHERE order_date IS NOT NULL)"""

PAYMENT_AMOUNT_MISMATCH_SQL = _PRELUDE + """SELECT 'payment_amount_mismatch' AS issue_type, payment_id AS issue_key
FROM mism"""

RECONCILIATION_ISSUES_SQL = _PRELUDE + """SELECT 'order_without_payment' AS issue_type, order_id AS issue_key FROM unpaid
UNION ALL SELECT 'payment_amount_mismatch', payment_id FROM mism"""

QUALITY_ISSUES_DATED_SQL = _PRELUDE + "SELECT * FROM qid"

# --- table rules -----------------------------------------------------------------

_FEED_SQL = {
    "customers": ("customer_feed", "customer_id",
                  ["customer_id", "region", "segment", "signup_date"]),
    "orders": ("order_feed", "order_id",
               ["order_id", "customer_id", "order_date", "product_category", "quantity",
                "order_amount", "discount_amount", "status"]),
    "payments": ("payment_feed", "payment_id",
                 ["payment_id", "order_id", "payment_date", "payment_method", "payment_status",
                  "payment_amount"]),
    "targets": ("kpi_targets", "metric_date",
                ["metric_date", "target_revenue", "target_payment_success_rate", "target_order_count"]),
}

_TYPED_SQL = {
    "customers": {"signup_date": _date},
    "orders": {"order_date": _date, "quantity": _int, "order_amount": _money, "discount_amount": _money},
    "payments": {"payment_date": _date, "payment_amount": _money},
    "targets": {"metric_date": _date, "target_revenue": _money,
                "target_payment_success_rate": _rate, "target_order_count": _int},
}

_WIDTH_SQL = {
    "customers": {"customer_id": 20, "region": 50, "segment": 30},
    "orders": {"order_id": 20, "customer_id": 20, "product_category": 30, "status": 20},
    "payments": {"payment_id": 20, "order_id": 20, "payment_method": 30, "payment_status": 20},
    "targets": {},
}

_CHECK_SQL = {
    "orders": {"quantity": f"{_int('quantity')} > 0", "order_amount": f"{_money('order_amount')} >= 0",
               "discount_amount": f"{_money('discount_amount')} >= 0",
               "status": f"{_blank('status')} IN ('completed', 'pending', 'cancelled')"},
    "payments": {"payment_status": f"{_blank('payment_status')} IN ('success', 'failed', 'pending')",
                 "payment_amount": f"{_money('payment_amount')} >= 0"},
    "targets": {"target_revenue": f"{_money('target_revenue')} >= 0",
                "target_payment_success_rate": f"{_rate('target_payment_success_rate')} BETWEEN 0 AND 1",
                "target_order_count": f"{_int('target_order_count')} >= 0"},
}


def _violation(table: str, rule: str, column: str, cond: str) -> str:
    feed, key, _ = _FEED_SQL[table]
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
            f"{key} AS row_key, batch_id, line_no FROM {feed} WHERE {cond}")


_NULL_PARTS = [_violation(t, "not_null", c, f"{c} IS NULL OR trim({c}) = ''")
               for t, (_, _, cols) in _FEED_SQL.items() for c in cols]
_CHECK_PARTS = [_violation(t, "check", c, f"NOT ({cond})")
                for t, checks in _CHECK_SQL.items() for c, cond in checks.items()]
_TYPE_PARTS = ([_violation(t, "type", c, f"trim({c}) <> '' AND {parse(c)} IS NULL")
                for t, cols in _TYPED_SQL.items() for c, parse in cols.items()]
               + [_violation(t, "width", c, f"trim({c}) <> '' AND length({c}) > {w}")
                  for t, cols in _WIDTH_SQL.items() for c, w in cols.items()])
_FK_PARTS = [
    "SELECT 'orders' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, "
    "o.order_id AS row_key, o.batch_id, o.line_no FROM order_feed o WHERE trim(o.customer_id) <> '' "
    "AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id "
    "AND c.batch_id <= o.batch_id)",
    "SELECT 'payments', 'foreign_key', 'order_id', p.payment_id, p.batch_id, p.line_no "
    "FROM payment_feed p WHERE trim(p.order_id) <> '' "
    "AND NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.order_id = p.order_id AND o.batch_id <= p.batch_id)",
]

NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(_NULL_PARTS)
CHECK_VIOLATIONS_SQL = "\nUNION ALL\n".join(_CHECK_PARTS)
TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(_TYPE_PARTS)
REFERENCE_VIOLATIONS_SQL = "\nUNION ALL\n".join(_FK_PARTS)
_ALL_VIOLATIONS = "\nUNION ALL\n".join(_NULL_PARTS + _FK_PARTS + _CHECK_PARTS + _TYPE_PARTS)

_VALUE_VIOLATIONS = "\nUNION ALL\n".join(_NULL_PARTS + _CHECK_PARTS + _TYPE_PARTS)

KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'unique_key' AS rule, '{key}' AS column_name, {key} AS row_key, "
    f"CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS BIGINT) AS line_no FROM {feed} GROUP BY {key} "
    f"HAVING count(DISTINCT CAST(batch_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR)) > 1"
    for t, (feed, key, _) in _FEED_SQL.items())

VALIDATE_BATCH_SQL = f"""WITH v AS ({_ALL_VIOLATIONS}),
last_batch AS (SELECT max(batch_id) AS b FROM (SELECT batch_id FROM customer_feed UNION ALL
  SELECT batch_id FROM order_feed UNION ALL SELECT batch_id FROM payment_feed UNION ALL
  SELECT batch_id FROM kpi_targets))
SELECT table_name, rule, count(*) AS violations FROM v WHERE batch_id = (SELECT b FROM last_batch)
GROUP BY table_name, rule"""

FEED_VALIDATION_REPORT_SQL = f"""WITH v AS ({_ALL_VIOLATIONS})
SELECT batch_id, table_name, rule, count(*) AS violations FROM v GROUP BY batch_id, table_name, rule"""

REVIEW_VALIDATION_SQL = "\nUNION ALL\n".join(
    [f"SELECT review_id, 'not_null' AS rule, '{c}' AS column_name FROM investigation_reviews "
     f"WHERE {c} IS NULL OR trim({c}) = ''" for c in ("issue_key", "severity", "reviewer", "decision")]
    + ["SELECT review_id, 'not_null', 'reviewed_at' FROM investigation_reviews WHERE reviewed_at IS NULL",
       "SELECT review_id, 'check', 'severity' FROM investigation_reviews "
       "WHERE trim(severity) <> '' AND severity NOT IN ('low', 'medium', 'high')"]
    + [f"SELECT review_id, 'width', '{c}' FROM investigation_reviews WHERE length({c}) > {w}"
       for c, w in (("issue_key", 20), ("severity", 20), ("reviewer", 100), ("decision", 30))])

# --- incremental load --------------------------------------------------------------

UPSERT_CUSTOMERS_SQL = f"SELECT * EXCLUDE (ingested_at) FROM customer_feed {_latest('customer_id')}"
UPSERT_ORDERS_SQL = f"SELECT * EXCLUDE (ingested_at) FROM order_feed {_latest('order_id')}"
UPSERT_PAYMENTS_SQL = f"SELECT * EXCLUDE (ingested_at) FROM payment_feed {_latest('payment_id')}"
UPSERT_TARGETS_SQL = f"SELECT * EXCLUDE (ingested_at) FROM kpi_targets {_latest('metric_date')}"
INSERT_IF_ABSENT_ORDERS_SQL = ("SELECT * EXCLUDE (ingested_at) FROM order_feed QUALIFY row_number() OVER "
                               "(PARTITION BY order_id ORDER BY batch_id, line_no) = 1")

# --- KPIs ------------------------------------------------------------------------

ORDER_VALUES_SQL = _PRELUDE + "SELECT order_date, order_id, customer_id, net_revenue FROM ov"
PAYMENT_ROLLUP_SQL = _PRELUDE + "SELECT * FROM pr"
DAILY_KPIS_SQL = _PRELUDE + "SELECT * FROM dk"
LEDGER_DAILY_KPIS_SQL = _PRELUDE + "SELECT * FROM ldk"

KPI_TARGET_COMPARISON_SQL = _PRELUDE + """SELECT k.*, t.target_revenue, t.target_payment_success_rate,
  t.target_order_count, CAST(k.net_revenue - t.target_revenue AS DECIMAL(38,2)) AS revenue_variance,
  CASE WHEN k.net_revenue < t.target_revenue THEN 'below_target' ELSE 'on_target' END AS revenue_status
FROM dk k LEFT JOIN st t ON t.metric_date = k.order_date"""

_BASE_W = "OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"

TRAILING_BASELINE_SQL = _PRELUDE + f"""SELECT *, CAST(avg(net_revenue) {_BASE_W} AS DOUBLE) AS previous_7_day_avg
FROM dk"""

REVENUE_ANOMALIES_SQL = _PRELUDE + f"""SELECT order_date, net_revenue, CAST(avg_ AS DOUBLE) AS previous_7_day_avg,
  CASE WHEN n_ = 0 THEN 'insufficient_history'
       WHEN 5 * net_revenue * n_ < 4 * s_ THEN 'revenue_drop'
       WHEN 2 * net_revenue * n_ > 3 * s_ THEN 'revenue_spike'
       ELSE 'normal' END AS anomaly_type
FROM (SELECT *, avg(net_revenue) {_BASE_W} AS avg_, sum(net_revenue) {_BASE_W} AS s_,
             count(net_revenue) {_BASE_W} AS n_ FROM dk)"""

KPI_TOTALS_SQL = _PRELUDE + "SELECT count(*) AS days, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue FROM dk"
STAGING_REFRESH_SQL = KPI_TOTALS_SQL

DERIVE_TARGETS_SQL = _PRELUDE + """SELECT CAST(d AS DATE) AS metric_date,
  CAST(round(coalesce(v.rev, 0) * 1.00, 2) AS DECIMAL(38,2)) AS target_revenue,
  CAST(0.80 AS DECIMAL(5,4)) AS target_payment_success_rate, CAST(coalesce(v.n, 0) AS BIGINT) AS target_order_count
FROM (SELECT min(order_date) lo, max(order_date) hi FROM so) b,
     unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
LEFT JOIN (SELECT order_date, sum(net_revenue) rev, count(*) n FROM ov GROUP BY order_date) v
  ON v.order_date = CAST(d AS DATE)
WHERE b.lo IS NOT NULL"""

# --- breakdowns -------------------------------------------------------------------

REGIONAL_REVENUE_SQL = _PRELUDE + """SELECT o.order_date, c.region, count(DISTINCT o.order_id) AS orders,
  CAST(round(sum(o.order_amount - o.discount_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM so o JOIN sc c ON c.customer_id = o.customer_id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled' GROUP BY o.order_date, c.region"""

SEGMENT_REVENUE_SQL = _PRELUDE + """SELECT o.order_date, c.segment, count(DISTINCT o.order_id) AS orders,
  CAST(sum(o.order_amount - o.discount_amount) AS DECIMAL(38,2)) AS revenue
FROM so o JOIN sc c ON c.customer_id = o.customer_id
WHERE o.status IS NOT NULL AND o.status <> 'cancelled' GROUP BY o.order_date, c.segment"""

PAYMENT_METHOD_MIX_SQL = _PRELUDE + f"""SELECT payment_date, payment_method, count(*) AS payments,
  count(*) FILTER (WHERE payment_status = 'success') AS successful,
  {_pct("count(*) FILTER (WHERE payment_status = 'success')", "count(*)")} AS success_rate,
  CAST(sum(payment_amount) AS DECIMAL(38,2)) AS amount
FROM sp GROUP BY payment_date, payment_method"""

PRODUCT_REVENUE_SQL = _PRELUDE + f"""SELECT order_date, product_category, count(DISTINCT order_id) AS orders,
  CAST(sum(order_amount - discount_amount) AS DECIMAL(38,2)) AS revenue
FROM so WHERE {_NOT_CANCELLED} GROUP BY order_date, product_category"""

PAYMENT_SUMMARY_SQL = _PRELUDE + """SELECT payment_date, payment_status, count(*) AS payments,
  CAST(sum(payment_amount) AS DECIMAL(38,2)) AS amount FROM sp GROUP BY payment_date, payment_status"""

REGIONAL_DAILY_KPIS_SQL = _PRELUDE + f"""SELECT o.order_date, c.region, count(*) AS order_count,
  CAST(sum(o.net_revenue) AS DECIMAL(38,2)) AS net_revenue,
  {_pct("count(*) FILTER (WHERE coalesce(p.paid_success, false))", "count(*)")} AS payment_success_rate
FROM ov o JOIN sc c ON c.customer_id = o.customer_id LEFT JOIN pr p ON p.order_id = o.order_id
GROUP BY o.order_date, c.region"""

CUSTOMER_REVENUE_SQL = _PRELUDE + """SELECT customer_id, count(*) AS orders,
  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date FROM ov GROUP BY customer_id"""

SPLIT_PAYMENT_ORDERS_SQL = _PRELUDE + """SELECT p.order_id, p.payments, p.successful, p.paid_amount,
  o.order_amount - o.discount_amount AS net_value
FROM (SELECT order_id, count(*) AS payments, count(*) FILTER (WHERE payment_status = 'success') AS successful,
             CAST(sum(payment_amount) AS DECIMAL(38,2)) AS paid_amount
      FROM sp WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2) p
LEFT JOIN so o ON o.order_id = p.order_id"""

REVENUE_CHANGE_DRIVERS_SQL = _PRELUDE + f""", k AS (
  SELECT *, row_number() OVER (ORDER BY order_date ASC NULLS LAST) AS pos, sum(net_revenue) {_BASE_W} AS s_,
         count(net_revenue) {_BASE_W} AS n_ FROM dk),
a AS (SELECT order_date, pos, n_, CASE WHEN 5 * net_revenue * n_ < 4 * s_ THEN 'revenue_drop' ELSE 'revenue_spike' END
        AS anomaly_type
      FROM k WHERE order_date IS NOT NULL AND n_ > 0
       AND (5 * net_revenue * n_ < 4 * s_ OR 2 * net_revenue * n_ > 3 * s_)),
m AS (SELECT o.order_date AS day, 'region' AS dimension, c.region AS member, sum(o.net_revenue) AS revenue
      FROM ov o JOIN sc c ON c.customer_id = o.customer_id GROUP BY ALL
      UNION ALL SELECT order_date, 'product_category', product_category, sum(net_revenue) FROM ov GROUP BY ALL),
r AS (SELECT a.order_date, a.anomaly_type, m.dimension, m.member,
        CAST(coalesce(sum(m.revenue) FILTER (WHERE k.pos = a.pos), 0) AS DECIMAL(38,2)) AS revenue,
        coalesce(sum(m.revenue) FILTER (WHERE k.pos < a.pos), 0) AS total, any_value(a.n_) AS n
      FROM a JOIN k ON k.pos BETWEEN a.pos - 7 AND a.pos JOIN m ON m.day = k.order_date GROUP BY ALL),
d AS (SELECT *, CAST(sign(total) * ((2 * CAST(100 * abs(total) AS BIGINT) + n) // (2 * n)) / 100 AS DECIMAL(38,2)) AS baseline FROM r)
SELECT order_date, anomaly_type, dimension, member, revenue, baseline, revenue - baseline AS revenue_change,
  rank() OVER (PARTITION BY order_date, dimension
    ORDER BY CASE WHEN anomaly_type = 'revenue_drop' THEN revenue - baseline ELSE baseline - revenue END) AS driver_rank
FROM d"""

# --- investigation -------------------------------------------------------------------

TARGET_BREACHES_SQL = _PRELUDE + "SELECT * FROM tb"
ISSUES_BY_DATE_SQL = _PRELUDE + "SELECT * FROM ibd"
FINDINGS_SQL = _PRELUDE + "SELECT * FROM fnd"

REVIEW_HISTORY_SQL = """SELECT review_id, severity, reviewer, decision, reviewer_notes, reviewed_at
FROM investigation_reviews ORDER BY review_id DESC"""

REVIEW_QUEUE_SQL = _PRELUDE + """, k AS (
  SELECT date, severity, unnest(CASE WHEN len(quality_issue_keys) = 0 THEN [NULL]::VARCHAR[]
                                     ELSE quality_issue_keys END) AS issue_key FROM fnd),
lr AS (SELECT * FROM investigation_reviews QUALIFY row_number() OVER (PARTITION BY issue_key
       ORDER BY review_id DESC) = 1)
SELECT k.date, k.severity, k.issue_key, lr.review_id, lr.severity AS review_severity, lr.decision,
       lr.reviewed_at, true AS approval_required
FROM k LEFT JOIN lr ON lr.issue_key = k.issue_key"""

REVIEW_BACKLOG_SQL = _PRELUDE + """, i AS (SELECT issue_key, min(issue_date) AS issue_date FROM qid GROUP BY issue_key),
k AS (SELECT issue_key FROM qid UNION SELECT issue_key FROM investigation_reviews),
lr AS (SELECT issue_key, max(review_id) AS review_id FROM investigation_reviews GROUP BY issue_key)
SELECT k.issue_key, i.issue_date, CAST(DATE '2027-04-30' - i.issue_date AS INTEGER) AS days_open, r.review_id, r.decision
FROM k LEFT JOIN i ON i.issue_key = k.issue_key LEFT JOIN lr ON lr.issue_key = k.issue_key
LEFT JOIN investigation_reviews r ON r.review_id = lr.review_id
WHERE r.decision IS NULL OR trim(r.decision) = '' OR r.decision IN ('needs_more_evidence', 'escalated')"""

FINDINGS_SUMMARY_SQL = _PRELUDE + """, g AS (
  SELECT severity, 'revenue_below_target' AS reason, date, target_revenue - net_revenue AS gap
  FROM fnd WHERE list_contains(reasons, 'revenue_below_target')
  UNION ALL SELECT f.severity, 'payment_success_below_target', f.date,
    100 * t.target_payment_success_rate - f.payment_success_rate
  FROM fnd f JOIN tb t ON t.order_date = f.date WHERE t.payment_success_below_target
  UNION ALL SELECT severity, 'data_quality_issue', date, len(quality_issue_keys)
  FROM fnd WHERE len(quality_issue_keys) > 0),
w AS (SELECT severity, reason, count(*) AS days, sum(gap) AS total_gap, max(gap) AS worst_gap FROM g GROUP BY ALL)
SELECT w.severity, w.reason, w.days, CAST(w.total_gap AS DECIMAL(38,2)) AS total_gap,
  CAST(w.worst_gap AS DECIMAL(38,2)) AS worst_gap,
  (SELECT list(g.date ORDER BY g.date NULLS LAST) FROM g
   WHERE g.severity = w.severity AND g.reason = w.reason AND g.gap = w.worst_gap) AS worst_dates
FROM w"""

# The issues after every batch, recomputed from the rows delivered up to it.
ISSUE_HISTORY_SQL = f"""WITH
b AS (SELECT batch_id AS b, row_number() OVER (ORDER BY batch_id) AS n
      FROM (SELECT batch_id FROM order_feed UNION SELECT batch_id FROM payment_feed)),
bo AS (SELECT b.n, o.* FROM b JOIN ({_orders_typed(_blank)}) o ON o.batch_id <= b.b
       QUALIFY row_number() OVER (PARTITION BY b.n, o.order_id ORDER BY o.batch_id DESC, o.line_no DESC) = 1),
bp AS (SELECT b.n, p.* FROM b JOIN ({_payments_typed(_blank)}) p ON p.batch_id <= b.b
       QUALIFY row_number() OVER (PARTITION BY b.n, p.payment_id ORDER BY p.batch_id DESC, p.line_no DESC) = 1),
i AS (SELECT 'order_without_payment' AS issue_type, o.order_id AS issue_key, o.n
      FROM bo o ANTI JOIN bp p ON p.n = o.n AND p.order_id = o.order_id
      UNION SELECT 'payment_amount_mismatch', p.payment_id, p.n FROM bp p JOIN bo o ON o.n = p.n AND o.order_id = p.order_id
      WHERE p.payment_amount <> o.order_amount - o.discount_amount),
s AS (SELECT *, lag(n) OVER (PARTITION BY issue_type, issue_key ORDER BY n) AS before FROM i),
a AS (SELECT issue_type, issue_key, min(n) AS lo, max(n) AS hi,
             count(*) FILTER (WHERE before IS NULL OR before < n - 1) AS times_opened FROM s GROUP BY ALL)
SELECT a.issue_type, a.issue_key, f.b AS first_batch_id, a.times_opened, r.b IS NULL AS is_open, r.b AS resolved_batch_id
FROM a JOIN b f ON f.n = a.lo LEFT JOIN b r ON r.n = a.hi + 1"""

# --- reporting ------------------------------------------------------------------------

DATE_DIMENSION_SQL = _PRELUDE + """, d AS (SELECT order_date AS x FROM so UNION ALL SELECT payment_date FROM sp
  UNION ALL SELECT metric_date FROM st_rows UNION ALL SELECT issue_date FROM qid)
SELECT CAST(t.v AS DATE) AS date FROM (SELECT min(x) lo, max(x) hi FROM d) b,
  unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(v)
WHERE b.lo IS NOT NULL"""

KPI_SCORECARD_SQL = _PRELUDE + f""", m AS (
  SELECT count(*) AS order_count, CAST(sum(o.net_revenue) AS DECIMAL(38,2)) AS revenue,
         {_pct("count(*) FILTER (WHERE coalesce(p.paid_success, false))", "count(*)")} AS payment_success_rate
  FROM ov o LEFT JOIN pr p ON p.order_id = o.order_id
  WHERE o.order_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'),
tg AS (SELECT CAST(sum(target_revenue) AS DECIMAL(38,2)) AS target_revenue FROM st
       WHERE metric_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'),
ic AS (SELECT count(*) AS issue_count FROM qid WHERE issue_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31')
SELECT m.order_count, m.revenue, m.payment_success_rate, tg.target_revenue,
       CAST(m.revenue - tg.target_revenue AS DECIMAL(38,2)) AS revenue_variance,
       CASE WHEN m.revenue < tg.target_revenue THEN 'below_target' ELSE 'on_target' END AS revenue_status,
       ic.issue_count
FROM m, tg, ic"""

ISSUE_COUNTS_SQL = _PRELUDE + """SELECT issue_date, issue_type, count(*) AS issues FROM qid
WHERE issue_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
  AND issue_type IN ('order_without_payment', 'payment_amount_mismatch')
GROUP BY issue_date, issue_type"""

KPI_PATH_DIFFERENCES_SQL = _PRELUDE + """SELECT coalesce(s.order_date, l.order_date) AS order_date,
  s.order_count AS staging_order_count, l.order_count AS ledger_order_count,
  s.net_revenue AS staging_net_revenue, l.net_revenue AS ledger_net_revenue,
  s.payment_success_rate AS staging_payment_success_rate, l.payment_success_rate AS ledger_payment_success_rate
FROM dk s FULL OUTER JOIN ldk l ON s.order_date IS NOT DISTINCT FROM l.order_date
WHERE s.order_count IS DISTINCT FROM l.order_count OR s.net_revenue IS DISTINCT FROM l.net_revenue
   OR s.payment_success_rate IS DISTINCT FROM l.payment_success_rate"""

QUARANTINE_ORDERS_SQL = _PRELUDE + """, f AS (
  SELECT o.*, list_filter([
    CASE WHEN o.status NOT IN ('completed', 'pending', 'cancelled') THEN 'invalid_order_status' END,
    CASE WHEN coalesce(o.order_amount < 0, false) OR coalesce(o.discount_amount < 0, false)
         THEN 'negative_order_value' END,
    CASE WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customer_feed)
         THEN 'order_without_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM sp p WHERE p.order_id = o.order_id) THEN 'order_without_payment' END],
    lambda x: x IS NOT NULL) AS reasons FROM so o)
SELECT order_id, customer_id, order_date, status, order_amount, discount_amount, len(reasons) > 0 AS quarantined,
       list_sort(reasons) AS reasons FROM f"""

LATE_ARRIVALS_SQL = _PRELUDE + """, first_row AS (
  SELECT order_id, CAST(timezone('UTC', ingested_at) AS DATE) AS arrived FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, line_no) = 1)
SELECT o.order_date, count(*) AS orders, count(*) FILTER (WHERE f.arrived - o.order_date > 1) AS late_orders,
       CAST(max(f.arrived - o.order_date) AS INTEGER) AS max_delay_days
FROM so o JOIN first_row f ON f.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY o.order_date"""

LOAD_RUN_STATUS_SQL = """WITH last_run AS (SELECT * FROM load_runs
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY run_id DESC) = 1),
last_failed AS (SELECT * FROM load_runs WHERE status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY run_id DESC) = 1),
agg AS (SELECT batch_id, count(*) AS attempts, bool_or(status = 'success') AS ever_succeeded
        FROM load_runs GROUP BY batch_id)
SELECT a.batch_id, a.attempts, l.status AS final_status, f.error_message AS last_error,
       l.finished_at AS last_finished_at, a.ever_succeeded
FROM agg a JOIN last_run l ON l.batch_id = a.batch_id LEFT JOIN last_failed f ON f.batch_id = a.batch_id"""

KPI_EXPORT_SQL = _PRELUDE + "SELECT count(*) AS rows FROM ldk"
ISSUE_EXPORT_SQL = _PRELUDE + "SELECT count(*) AS rows FROM qid"

# K(b) for every batch b by brute force: the whole KPI computation per batch.
KPI_RESTATEMENTS_SQL = f"""WITH
b AS (SELECT DISTINCT batch_id AS b FROM (SELECT batch_id FROM order_feed UNION SELECT batch_id FROM payment_feed)),
bo AS (SELECT b.b, o.* FROM b JOIN ({_orders_typed(_label)}) o ON o.batch_id <= b.b
       QUALIFY row_number() OVER (PARTITION BY b.b, o.order_id ORDER BY o.batch_id DESC, o.line_no DESC) = 1),
bp AS (SELECT b.b, p.* FROM b JOIN ({_payments_typed(_label)}) p ON p.batch_id <= b.b
       QUALIFY row_number() OVER (PARTITION BY b.b, p.payment_id ORDER BY p.batch_id DESC, p.line_no DESC) = 1),
pr AS (SELECT b, order_id, bool_or(payment_status = 'success') AS paid FROM bp GROUP BY b, order_id),
k AS (SELECT o.b, o.order_date, count(*) AS order_count,
             CAST(sum(o.order_amount - o.discount_amount) AS DECIMAL(38,2)) AS net_revenue,
             {_pct("count(*) FILTER (WHERE coalesce(p.paid, false))", "count(*)")} AS payment_success_rate
      FROM bo o LEFT JOIN pr p ON p.b = o.b AND p.order_id = o.order_id
      WHERE o.status IS NOT NULL AND o.status <> 'cancelled' GROUP BY o.b, o.order_date),
seq AS (SELECT b, lag(b) OVER (ORDER BY b) AS prev FROM b),
cur AS (SELECT s.b, s.prev, k.order_date, k.order_count, k.net_revenue, k.payment_success_rate
        FROM seq s JOIN k ON k.b = s.b),
old AS (SELECT s.b, k.order_date, k.order_count, k.net_revenue, k.payment_success_rate
        FROM seq s JOIN k ON k.b = s.prev)
SELECT coalesce(c.b, o.b) AS batch_id, coalesce(c.order_date, o.order_date) AS order_date,
  CASE WHEN o.b IS NULL THEN 'new' WHEN c.b IS NULL THEN 'removed' ELSE 'changed' END AS change,
  c.order_count, c.net_revenue, c.payment_success_rate
FROM cur c FULL OUTER JOIN old o ON o.b = c.b AND o.order_date IS NOT DISTINCT FROM c.order_date
WHERE o.b IS NULL OR c.b IS NULL OR c.order_count IS DISTINCT FROM o.order_count
   OR c.net_revenue IS DISTINCT FROM o.net_revenue OR c.payment_success_rate IS DISTINCT FROM o.payment_success_rate"""

# Streams converge to their batch counterparts once every row has arrived.
STREAM_ORDER_LEDGER_SQL = UPSERT_ORDERS_SQL
STREAM_DAILY_KPIS_SQL = DAILY_KPIS_SQL
STREAM_PAYMENT_SUMMARY_SQL = PAYMENT_SUMMARY_SQL
STREAM_UNPAID_ORDERS_SQL = ORDER_WITHOUT_PAYMENT_SQL
STREAM_QUALITY_ISSUES_DATED_SQL = QUALITY_ISSUES_DATED_SQL
STREAM_REVENUE_ANOMALIES_SQL = REVENUE_ANOMALIES_SQL
STREAM_BATCH_VALIDATION_SQL = FEED_VALIDATION_REPORT_SQL

CUSTOMER_HISTORY_SQL = _PRELUDE + """, v AS (
    SELECT * FROM sc_rows QUALIFY row_number() OVER (PARTITION BY customer_id, batch_id ORDER BY line_no DESC) = 1),
marked AS (SELECT *, row_number() OVER w = 1 OR lag(region) OVER w IS DISTINCT FROM region
                  OR lag(segment) OVER w IS DISTINCT FROM segment AS begins
           FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
p AS (SELECT customer_id, batch_id AS from_batch_id, region, segment,
             lead(batch_id) OVER w AS to_batch_id, row_number() OVER w = 1 AS is_first
      FROM marked WHERE begins WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
o AS (SELECT *, CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS day FROM ov WHERE order_date IS NOT NULL)
SELECT p.customer_id, p.from_batch_id, p.to_batch_id, p.region, p.segment, count(o.order_id) AS orders,
       CAST(coalesce(sum(o.net_revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM p LEFT JOIN o ON o.customer_id = p.customer_id AND (p.is_first OR p.from_batch_id <= o.day)
                      AND (p.to_batch_id IS NULL OR o.day < p.to_batch_id)
GROUP BY ALL"""

RECEIVABLES_AGING_SQL = _PRELUDE + """, b AS (
    SELECT o.customer_id, greatest(DATE '2026-12-31' - o.order_date, 0) AS age, o.order_date,
           CASE WHEN o.status = 'cancelled' THEN 0 ELSE o.order_amount - o.discount_amount END
           - coalesce((SELECT sum(p.payment_amount) FROM sp p WHERE p.order_id = o.order_id AND p.payment_status = 'success'), 0) AS x
    FROM so o WHERE o.status IS NOT NULL)
SELECT customer_id, count(*) FILTER (WHERE x > 0) AS open_orders,
       coalesce(sum(x) FILTER (WHERE x > 0 AND order_date IS NOT NULL AND age <= 30), 0) AS due_0_30,
       coalesce(sum(x) FILTER (WHERE x > 0 AND order_date IS NOT NULL AND age BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(x) FILTER (WHERE x > 0 AND order_date IS NOT NULL AND age BETWEEN 61 AND 90), 0) AS due_61_90,
       coalesce(sum(x) FILTER (WHERE x > 0 AND order_date IS NOT NULL AND age > 90), 0) AS due_over_90,
       coalesce(sum(x) FILTER (WHERE x > 0 AND order_date IS NULL), 0) AS due_undated,
       coalesce(sum(-x) FILTER (WHERE x < 0), 0) AS credit
FROM b WHERE x <> 0 GROUP BY customer_id"""

# Rows a value rule reports, then orders whose customer has no good row, then payments whose order has none.
SALVAGE_LOAD_SQL = f"""WITH
v AS ({_VALUE_VIOLATIONS}),
own AS (SELECT DISTINCT table_name, batch_id, line_no, rule || ':' || column_name AS reason FROM v),
good_customers AS (SELECT customer_id FROM customer_feed ANTI JOIN
    (SELECT * FROM own WHERE table_name = 'customers') USING (batch_id, line_no)),
orphans AS (SELECT DISTINCT 'orders' AS table_name, batch_id, line_no, 'foreign_key:customer_id' AS reason FROM order_feed
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM good_customers)),
bad_orders AS (SELECT * FROM own WHERE table_name = 'orders' UNION ALL SELECT * FROM orphans),
good_orders AS (SELECT order_id FROM order_feed ANTI JOIN bad_orders USING (batch_id, line_no)),
unmatched AS (SELECT DISTINCT 'payments' AS table_name, batch_id, line_no, 'foreign_key:order_id' AS reason FROM payment_feed
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM good_orders)),
reasons AS (SELECT * FROM own UNION ALL SELECT * FROM orphans UNION ALL SELECT * FROM unmatched),
keys AS (SELECT DISTINCT 'customers' AS table_name, customer_id AS row_key, batch_id, line_no FROM customer_feed
    UNION ALL SELECT DISTINCT 'orders', order_id, batch_id, line_no FROM order_feed
    UNION ALL SELECT DISTINCT 'payments', payment_id, batch_id, line_no FROM payment_feed
    UNION ALL SELECT DISTINCT 'targets', metric_date, batch_id, line_no FROM kpi_targets)
SELECT table_name, row_key, batch_id, line_no, list_sort(list(reason)) AS reasons
FROM reasons JOIN keys USING (table_name, batch_id, line_no) GROUP BY ALL"""
