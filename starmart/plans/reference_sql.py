"""Reference SQL (DuckDB dialect) for the warehouse queries, used as an independent test.

Each constant is one self-contained query over the six raw feeds registered
as views under their own names (raw_members, raw_orders, ...). The nine
warehouse tables are rebuilt as common table expressions with window
functions and regular expressions, a different route from the Spark plans,
so agreement between the two is evidence that both follow the same rules.
"""

from __future__ import annotations

from starmart.functions.nulls import NA_TOKENS
from starmart.sources.feeds import FEED_COLUMNS

_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_DAY = "([0-9]{1,2}| [0-9])"
_DMY = _DAY + "/([0-9]{1,2})/([0-9]{4})"
_YMD = "([0-9]{4})-([0-9]{1,2})-" + _DAY
_DMY_HMS = _DMY + "[ \\t\\n\\r\\f\\v]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_NUM = "[ \\t\\n\\r\\f\\v]*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[ \\t\\n\\r\\f\\v]*"


def nz(c: str) -> str:
    """The cell, or NULL when it is missing."""
    return f"(CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END)"


def _part(c: str, pattern: str, i: int) -> str:
    return f"TRY_CAST(trim(regexp_extract({c}, '^{pattern}$', {i})) AS INTEGER)"


def _ymd(y: str, m: str, d: str) -> str:
    return f"(CASE WHEN {y} >= 1 THEN CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE) END)"


def sql_date(c: str) -> str:
    """Day-first date: D/M/YYYY, else YYYY-M-D, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_DMY}') THEN {_ymd(_part(c, _DMY, 3), _part(c, _DMY, 2), _part(c, _DMY, 1))}"
        f" WHEN regexp_full_match({c}, '{_YMD}') THEN {_ymd(_part(c, _YMD, 1), _part(c, _YMD, 2), _part(c, _YMD, 3))} END)"
    )


def sql_timestamp(c: str) -> str:
    """D/M/YYYY H:M:S, else D/M/YYYY at midnight, else NULL."""
    p = _DMY_HMS
    y, mo, d, h, mi, s = (_part(c, p, i) for i in (3, 2, 1, 4, 5, 6))
    full = (
        f"(CASE WHEN {y} >= 1 AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 THEN "
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {mo}, {d}, {h}, {mi}, {s}), '%Y-%m-%d %H:%M:%S') END)"
    )
    day = f"CAST({_ymd(_part(c, _DMY, 3), _part(c, _DMY, 2), _part(c, _DMY, 1))} AS TIMESTAMP)"
    return f"(CASE WHEN regexp_full_match({c}, '{p}') THEN {full} WHEN regexp_full_match({c}, '{_DMY}') THEN {day} END)"


def sql_money(c: str) -> str:
    """Amount as DECIMAL(10,2), NULL when missing, not a number or out of range."""
    r = f"round(TRY_CAST(regexp_extract({c}, '^{_NUM}$', 1) AS DECIMAL(38,20)), 2)"
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') AND abs({r}) <= 99999999.99 THEN CAST({r} AS DECIMAL(10,2)) END)"


def sql_money_valid(c: str) -> str:
    return f"({c} IS NULL OR {sql_money(c)} IS NOT NULL)"


MONTH_NAME = "rpad(strftime(make_date(2000, month, 1), '%B'), 9, ' ')"

WAREHOUSE_CTES = f"""
members_valid AS (
  SELECT feed_row, {nz('Id')} AS member_id, {nz('Name')} AS member_name, {nz('MembershipType')} AS membership_type,
         {sql_date(nz('JoinDate'))} AS join_date, {sql_date(nz('ExpirationDate'))} AS expiration_date
  FROM raw_members),
dim_members AS (
  SELECT member_id, member_name, membership_type, join_date, expiration_date FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY feed_row) AS rn FROM members_valid
    WHERE member_id IS NOT NULL AND join_date IS NOT NULL AND expiration_date IS NOT NULL) WHERE rn = 1),
dim_stores AS (
  SELECT store_id, 'Store ' || store_id AS store_name FROM (SELECT DISTINCT {nz('StoreID')} AS store_id FROM raw_orders) WHERE store_id IS NOT NULL
  UNION ALL SELECT 'NONE', 'No Store' WHERE NOT EXISTS (SELECT 1 FROM raw_orders WHERE {nz('StoreID')} = 'NONE')),
campaigns_valid AS (
  SELECT feed_row, {nz('CampaignID')} AS campaign_id, {nz('TargetAudience')} AS target_audience, {nz('StoreID')} AS store_id,
         {sql_date(nz('CampaignStartDate'))} AS campaign_start_date, {sql_date(nz('CampaignEndDate'))} AS campaign_end_date
  FROM raw_marketing),
campaigns_first AS (
  SELECT campaign_id, target_audience, store_id, campaign_start_date, campaign_end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY feed_row) AS rn FROM campaigns_valid
    WHERE campaign_id IS NOT NULL AND campaign_start_date IS NOT NULL AND campaign_end_date IS NOT NULL) WHERE rn = 1),
dim_campaigns AS (
  SELECT * FROM campaigns_first
  UNION ALL SELECT 'NONE', 'No Campaign', 'NONE', DATE '2020-01-01', DATE '2099-12-31'
  WHERE NOT EXISTS (SELECT 1 FROM campaigns_first WHERE campaign_id = 'NONE')),
dim_items AS (
  SELECT row_number() OVER (ORDER BY first_row) AS item_id, item_name FROM (
    SELECT {nz('ItemName')} AS item_name, min(feed_row) AS first_row FROM raw_order_items
    WHERE {nz('ItemName')} IS NOT NULL GROUP BY 1)),
orders_valid AS (
  SELECT feed_row, {nz('OrderID')} AS order_id, {nz('MemberID')} AS member_id,
         coalesce({nz('StoreID')}, 'NONE') AS store_id, coalesce({nz('CampaignID')}, 'NONE') AS campaign_id,
         {sql_date(nz('OrderDate'))} AS order_date, {nz('SubTotal')} AS subtotal_text, {nz('Total')} AS total_text
  FROM raw_orders),
fact_orders AS (
  SELECT order_id, member_id, store_id, campaign_id, order_date,
         {sql_money('subtotal_text')} AS subtotal, {sql_money('total_text')} AS total, subtotal_text, total_text FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_row) AS rn FROM orders_valid
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL) WHERE rn = 1),
dim_member_preferences AS (
  SELECT row_number() OVER (ORDER BY feed_row) AS preference_id, member_id, preference_description FROM (
    SELECT feed_row, {nz('MemberID')} AS member_id, {nz('Preference')} AS preference_description FROM raw_preferences)
  WHERE member_id IS NOT NULL AND preference_description IS NOT NULL),
fact_order_items AS (
  SELECT row_number() OVER (ORDER BY l.feed_row) AS order_item_id, l.order_id, i.item_id, {sql_money('l.price_text')} AS price, l.price_text
  FROM (SELECT feed_row, {nz('OrderID')} AS order_id, {nz('ItemName')} AS item_name, {nz('Price')} AS price_text FROM raw_order_items) l
  JOIN dim_items i ON l.item_name = i.item_name
  WHERE l.order_id IS NOT NULL),
fact_order_status AS (
  SELECT row_number() OVER (ORDER BY feed_row) AS status_id, order_id, status, status_timestamp FROM (
    SELECT feed_row, {nz('OrderID')} AS order_id, {nz('Status')} AS status, {sql_timestamp(nz('StatusTimestamp'))} AS status_timestamp
    FROM raw_order_status)
  WHERE order_id IS NOT NULL AND status IS NOT NULL AND status_timestamp IS NOT NULL),
cal_orders AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
  FROM fact_orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'),
milestones AS (
  SELECT order_id,
         min(CASE WHEN status = 'Submitted' THEN status_timestamp END) AS submitted_at,
         min(CASE WHEN status = 'In Progress' THEN status_timestamp END) AS in_progress_at,
         min(CASE WHEN status = 'Delivered' THEN status_timestamp END) AS delivered_at,
         min(CASE WHEN status = 'Cancelled' THEN status_timestamp END) AS cancelled_at,
         count(*) AS status_rows,
         count(*) FILTER (WHERE status NOT IN ('Submitted', 'In Progress', 'Delivered', 'Cancelled')) AS other_status_rows
  FROM fact_order_status GROUP BY order_id),
fulfilled AS (
  SELECT m.*, o.store_id,
         epoch(in_progress_at) - epoch(submitted_at) AS processing_seconds,
         epoch(delivered_at) - epoch(in_progress_at) AS delivery_seconds,
         epoch(delivered_at) - epoch(submitted_at) AS total_seconds
  FROM milestones m JOIN fact_orders o USING (order_id)
  WHERE submitted_at IS NOT NULL AND in_progress_at IS NOT NULL AND delivered_at IS NOT NULL)
"""


def _q(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES.strip()}\n{body.strip()}"


BUILD_DIM_STORES_SQL = _q("SELECT store_id, store_name FROM dim_stores")
BUILD_DIM_MEMBERS_SQL = _q("SELECT * FROM dim_members")
BUILD_DIM_MEMBER_PREFERENCES_SQL = _q("SELECT * FROM dim_member_preferences")
BUILD_DIM_CAMPAIGNS_SQL = _q("SELECT * FROM dim_campaigns")
BUILD_DIM_ITEMS_SQL = _q("SELECT item_id, item_name FROM dim_items")
BUILD_FACT_ORDERS_SQL = _q("SELECT order_id, member_id, store_id, campaign_id, order_date, subtotal, total FROM fact_orders")
BUILD_FACT_ORDER_ITEMS_SQL = _q("SELECT order_item_id, order_id, item_id, price FROM fact_order_items")
BUILD_FACT_ORDER_STATUS_SQL = _q("SELECT * FROM fact_order_status")

REVENUE_BY_STORE_CAMPAIGN_SQL = _q("""
SELECT s.store_id, s.store_name, c.campaign_id, c.target_audience,
       strftime(c.campaign_start_date, '%Y-%m-%d') AS campaign_start, strftime(c.campaign_end_date, '%Y-%m-%d') AS campaign_end,
       sum(o.total) AS gross_revenue, count(*) AS total_orders, CAST(sum(o.total) AS DOUBLE) / count(*) AS average_order_value
FROM fact_orders o JOIN dim_stores s ON o.store_id = s.store_id JOIN dim_campaigns c ON o.campaign_id = c.campaign_id
GROUP BY ALL ORDER BY s.store_id, gross_revenue DESC NULLS FIRST
""")

MONTHLY_SPENDER_EXTREMES_SQL = _q(f"""
, spend AS (
  SELECT o.year, o.month, m.member_id, m.member_name, m.membership_type, sum(o.total) AS total_spent
  FROM cal_orders o JOIN dim_members m ON o.member_id = m.member_id GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY total_spent DESC NULLS FIRST) AS hi,
            rank() OVER (PARTITION BY year, month ORDER BY total_spent ASC NULLS LAST) AS lo FROM spend)
SELECT year, month, {MONTH_NAME} AS month_name, 'Highest Spender' AS spending_category, member_id, member_name, membership_type, total_spent FROM ranked WHERE hi = 1
UNION ALL
SELECT year, month, {MONTH_NAME}, 'Lowest Spender', member_id, member_name, membership_type, total_spent FROM ranked WHERE lo = 1
ORDER BY year, month, spending_category
""".replace("\n, spend", ", spend", 1))

MONTHLY_ITEM_POPULARITY_SQL = _q(f"""
, counts AS (
  SELECT o.year, o.month, i.item_name, count(*) AS order_count, sum(l.price) AS total_revenue
  FROM fact_order_items l JOIN cal_orders o USING (order_id) JOIN dim_items i USING (item_id) GROUP BY o.year, o.month, i.item_id, i.item_name),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year, month ORDER BY order_count DESC) AS d,
            rank() OVER (PARTITION BY year, month ORDER BY order_count ASC) AS a FROM counts)
SELECT year, month, {MONTH_NAME} AS month_name, 'Most Popular' AS popularity_category, CAST(d AS INTEGER) AS rank, item_name, order_count, total_revenue FROM ranked WHERE d <= 2
UNION ALL
SELECT year, month, {MONTH_NAME}, 'Least Popular', CAST(a AS INTEGER), item_name, order_count, total_revenue FROM ranked WHERE a <= 2
ORDER BY year, month, popularity_category, rank
""")

STORE_FULFILMENT_TIMES_SQL = _q("""
SELECT s.store_id, s.store_name,
       sum(processing_seconds) / (60.0 * count(*)) AS avg_processing_time_minutes,
       sum(delivery_seconds) / (60.0 * count(*)) AS avg_delivery_time_minutes,
       sum(total_seconds) / (60.0 * count(*)) AS avg_total_time_minutes,
       count(*) AS total_orders
FROM fulfilled f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY ALL ORDER BY avg_total_time_minutes
""")

REVENUE_BY_MEMBER_SQL = _q("""
SELECT m.member_id, m.member_name, m.membership_type, sum(o.total) AS gross_revenue, count(*) AS total_orders,
       CAST(sum(o.total) AS DOUBLE) / count(*) AS average_order_value
FROM fact_orders o JOIN dim_members m ON o.member_id = m.member_id GROUP BY ALL
""")

REVENUE_BY_MEMBERSHIP_TYPE_SQL = _q("""
SELECT m.membership_type, sum(o.total) AS gross_revenue, count(*) AS total_orders,
       CAST(sum(o.total) AS DOUBLE) / count(*) AS average_order_value
FROM fact_orders o JOIN dim_members m ON o.member_id = m.member_id GROUP BY ALL
""")

NORMALIZE_FEED_NULLS_SQL = f"""
SELECT feed_row, {nz('OrderID')} AS OrderID, {nz('MemberID')} AS MemberID, {nz('StoreID')} AS StoreID,
       {nz('CampaignID')} AS CampaignID, {nz('OrderDate')} AS OrderDate, {nz('SubTotal')} AS SubTotal, {nz('Total')} AS Total
FROM raw_orders
"""

PARSE_FEED_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, feed_row, '{col}' AS column_name, {col} AS raw_text, {sql_date(nz(col))} AS parsed_date FROM {feed}"
    for feed, col in (
        ("raw_members", "JoinDate"), ("raw_members", "ExpirationDate"),
        ("raw_marketing", "CampaignStartDate"), ("raw_marketing", "CampaignEndDate"),
        ("raw_orders", "OrderDate"),
    )
)

PARSE_STATUS_TIMESTAMPS_SQL = f"""
SELECT feed_row, StatusTimestamp AS raw_text, {sql_timestamp(nz('StatusTimestamp'))} AS status_timestamp FROM raw_order_status
"""

PARSE_MONEY_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, feed_row, '{col}' AS column_name, {col} AS raw_text, "
    f"{sql_money(nz(col))} AS amount, {sql_money_valid(nz(col))} AS valid FROM {feed}"
    for feed, col in (("raw_orders", "SubTotal"), ("raw_orders", "Total"), ("raw_order_items", "Price"))
)


def _reject(feed: str, required: list[tuple[str, str]]) -> str:
    whens = []
    for col, kind in required:
        v = nz(col)
        whens.append(f"WHEN {v} IS NULL THEN 'missing {col}'")
        if kind == "date":
            whens.append(f"WHEN {sql_date(v)} IS NULL THEN 'unparseable {col}'")
        if kind == "time":
            whens.append(f"WHEN {sql_timestamp(v)} IS NULL THEN 'unparseable {col}'")
    vals = []
    for col, kind in required:
        v = nz(col)
        test = f"{v} IS NULL" if kind == "present" else f"{(sql_date if kind == 'date' else sql_timestamp)(v)} IS NULL"
        vals.append(f"WHEN {test} THEN {v}")
    return (
        f"SELECT * FROM (SELECT '{feed}' AS feed, feed_row, CASE {' '.join(whens)} END AS reason, "
        f"CASE {' '.join(vals)} END AS raw_value FROM {feed}) WHERE reason IS NOT NULL"
    )


FEED_REJECTS_SQL = " UNION ALL ".join([
    _reject("raw_members", [("Id", "present"), ("JoinDate", "date"), ("ExpirationDate", "date")]),
    _reject("raw_preferences", [("MemberID", "present"), ("Preference", "present")]),
    _reject("raw_marketing", [("CampaignID", "present"), ("CampaignStartDate", "date"), ("CampaignEndDate", "date")]),
    _reject("raw_orders", [("OrderID", "present"), ("OrderDate", "date")]),
    _reject("raw_order_items", [("OrderID", "present"), ("ItemName", "present")]),
    _reject("raw_order_status", [("OrderID", "present"), ("Status", "present"), ("StatusTimestamp", "time")]),
])

LOAD_ROW_COUNTS_SQL = _q(f"""
, rejects AS ({FEED_REJECTS_SQL}),
counts AS (
  SELECT 'dim_members' AS table_name, 'raw_members' AS source_feed, (SELECT count(*) FROM raw_members) AS rows_read, (SELECT count(*) FROM dim_members) AS rows_loaded, false AS keeps_repeats
  UNION ALL SELECT 'dim_member_preferences', 'raw_preferences', (SELECT count(*) FROM raw_preferences), (SELECT count(*) FROM dim_member_preferences), true
  UNION ALL SELECT 'dim_campaigns', 'raw_marketing', (SELECT count(*) FROM raw_marketing), (SELECT count(*) FROM campaigns_first), false
  UNION ALL SELECT 'fact_orders', 'raw_orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM fact_orders), false
  UNION ALL SELECT 'fact_order_items', 'raw_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM fact_order_items), true
  UNION ALL SELECT 'fact_order_status', 'raw_order_status', (SELECT count(*) FROM raw_order_status), (SELECT count(*) FROM fact_order_status), true)
SELECT c.table_name, c.source_feed, c.rows_read, r.n AS rows_rejected,
       c.rows_read - r.n - c.rows_loaded AS rows_superseded, c.rows_loaded
FROM counts c JOIN (SELECT feed, count(*) AS n FROM rejects GROUP BY feed) r ON r.feed = c.source_feed
""")

CHECK_UNIQUE_KEYS_SQL = f"""
WITH offered AS (
  SELECT 'dim_members' AS table_name, {nz('Id')} AS key_value,
         [Id, Name, MembershipType, JoinDate, ExpirationDate] AS row_text
  FROM raw_members WHERE {sql_date(nz('JoinDate'))} IS NOT NULL AND {sql_date(nz('ExpirationDate'))} IS NOT NULL
  UNION ALL
  SELECT 'dim_campaigns', {nz('CampaignID')}, [CampaignID, TargetAudience, StoreID, CampaignStartDate, CampaignEndDate]
  FROM raw_marketing WHERE {sql_date(nz('CampaignStartDate'))} IS NOT NULL AND {sql_date(nz('CampaignEndDate'))} IS NOT NULL
  UNION ALL
  SELECT 'fact_orders', {nz('OrderID')}, [OrderID, MemberID, StoreID, CampaignID, OrderDate, SubTotal, Total]
  FROM raw_orders WHERE {sql_date(nz('OrderDate'))} IS NOT NULL)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT row_text) AS versions
FROM offered GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = _q("""
, fk AS (
  SELECT 'dim_member_preferences.member_id' AS child, member_id AS v FROM dim_member_preferences WHERE member_id NOT IN (SELECT member_id FROM dim_members)
  UNION ALL SELECT 'fact_orders.member_id', member_id FROM fact_orders WHERE member_id NOT IN (SELECT member_id FROM dim_members)
  UNION ALL SELECT 'dim_campaigns.store_id', store_id FROM dim_campaigns WHERE store_id NOT IN (SELECT store_id FROM dim_stores)
  UNION ALL SELECT 'fact_orders.store_id', store_id FROM fact_orders WHERE store_id NOT IN (SELECT store_id FROM dim_stores)
  UNION ALL SELECT 'fact_orders.campaign_id', campaign_id FROM fact_orders WHERE campaign_id NOT IN (SELECT campaign_id FROM dim_campaigns)
  UNION ALL SELECT 'fact_orders.order_date', strftime(order_date, '%Y-%m-%d') FROM fact_orders WHERE order_date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
  UNION ALL SELECT 'fact_order_items.order_id', order_id FROM fact_order_items WHERE order_id NOT IN (SELECT order_id FROM fact_orders)
  UNION ALL SELECT 'fact_order_status.order_id', order_id FROM fact_order_status WHERE order_id NOT IN (SELECT order_id FROM fact_orders)
  UNION ALL SELECT 'fact_order_items.item_id', CAST(item_id AS VARCHAR) FROM fact_order_items WHERE item_id NOT IN (SELECT item_id FROM dim_items))
SELECT child, v AS orphan_value, count(*) AS child_rows FROM fk WHERE v IS NOT NULL GROUP BY ALL
""")


def _too_long(table: str, key: str, col: str, limit: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({key} AS VARCHAR) AS key_value, 'too long' AS problem "
        f"FROM {table} WHERE length({col}) > {limit}"
    )


def _bad_amount(table: str, key: str, col: str, text: str) -> str:
    return (
        f"SELECT '{table}', '{col}', CAST({key} AS VARCHAR), 'bad amount' FROM {table} WHERE NOT {sql_money_valid(text)}"
    )


def _domains() -> str:
    from starmart.schema import PRIMARY_KEYS, TEXT_LIMITS

    parts = [_too_long(t, PRIMARY_KEYS[t], c, n) for t, cols in TEXT_LIMITS.items() for c, n in cols.items()]
    parts += [
        _bad_amount("fact_orders", "order_id", "subtotal", "subtotal_text"),
        _bad_amount("fact_orders", "order_id", "total", "total_text"),
        _bad_amount("fact_order_items", "order_item_id", "price", "price_text"),
    ]
    return " UNION ALL ".join(parts)


CHECK_COLUMN_DOMAINS_SQL = _q(_domains())

ITEM_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT {nz('ItemName')} AS name, count(*) AS n FROM raw_order_items WHERE {nz('ItemName')} IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(trim(name, ' \t\n\r\f\v'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS name_key,
       list_sort(list(name)) AS variants, sum(n) AS lines
FROM names GROUP BY 1 HAVING count(*) >= 2
"""

MONTHLY_REVENUE_BY_STORE_SQL = _q("""
SELECT o.store_id, year, month, sum(total) AS gross_revenue, count(*) AS total_orders
FROM cal_orders o JOIN dim_stores s ON o.store_id = s.store_id GROUP BY ALL
""")

STORE_REVENUE_RANK_BY_MONTH_SQL = _q("""
, m AS (SELECT o.store_id, year, month, sum(total) AS gross_revenue
        FROM cal_orders o JOIN dim_stores s ON o.store_id = s.store_id GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY gross_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank FROM m
""")

GUEST_REVENUE_SHARE_BY_MONTH_SQL = _q("""
SELECT year, month,
       count(*) FILTER (WHERE member_id IS NULL) AS guest_orders,
       coalesce(sum(total) FILTER (WHERE member_id IS NULL), 0) AS guest_revenue,
       count(*) FILTER (WHERE member_id IS NOT NULL) AS member_orders,
       coalesce(sum(total) FILTER (WHERE member_id IS NOT NULL), 0) AS member_revenue
FROM cal_orders GROUP BY ALL
""")

WEEKDAY_REVENUE_BY_STORE_SQL = _q("""
SELECT store_id, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week, strftime(order_date, '%A') AS day_name,
       isodow(order_date) >= 6 AS is_weekend, count(*) AS total_orders, sum(total) AS gross_revenue
FROM cal_orders GROUP BY ALL
""")

ORDER_STATUS_MILESTONES_SQL = _q("SELECT * FROM milestones")

STATUS_FUNNEL_BY_STORE_SQL = _q("""
SELECT o.store_id, count(*) AS orders,
       count(m.submitted_at) AS submitted, count(m.in_progress_at) AS in_progress,
       count(m.delivered_at) AS delivered, count(m.cancelled_at) AS cancelled,
       count(*) FILTER (WHERE m.order_id IS NULL) AS no_status
FROM fact_orders o LEFT JOIN milestones m USING (order_id) GROUP BY ALL
""")

STATUS_SEQUENCE_ANOMALIES_SQL = _q("""
, a AS (
  SELECT order_id, submitted_at, in_progress_at, delivered_at, cancelled_at,
         concat_ws(',',
           CASE WHEN in_progress_at < submitted_at THEN 'in_progress_before_submitted' END,
           CASE WHEN delivered_at < in_progress_at THEN 'delivered_before_in_progress' END,
           CASE WHEN delivered_at < submitted_at THEN 'delivered_before_submitted' END,
           CASE WHEN delivered_at IS NOT NULL AND cancelled_at IS NOT NULL THEN 'delivered_and_cancelled' END) AS anomalies
  FROM milestones)
SELECT * FROM a WHERE anomalies <> ''
""")

STORE_MONTHLY_FULFILMENT_TIMES_SQL = _q("""
SELECT store_id, CAST(year(submitted_at) AS INTEGER) AS year, CAST(month(submitted_at) AS INTEGER) AS month,
       sum(processing_seconds) / (60.0 * count(*)) AS avg_processing_time_minutes,
       sum(delivery_seconds) / (60.0 * count(*)) AS avg_delivery_time_minutes,
       sum(total_seconds) / (60.0 * count(*)) AS avg_total_time_minutes,
       count(*) AS total_orders
FROM fulfilled GROUP BY ALL
""")

FULFILMENT_TIME_PERCENTILES_BY_STORE_SQL = _q("""
, v AS (SELECT store_id, total_seconds / 60.0 AS m FROM fulfilled),
r AS (SELECT store_id, m, row_number() OVER (PARTITION BY store_id ORDER BY m) AS rn, count(*) OVER (PARTITION BY store_id) AS n FROM v)
SELECT store_id, any_value(n) AS orders,
       min(m) FILTER (WHERE rn >= ceil(n * 0.5)) AS median_total_minutes,
       min(m) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90_total_minutes,
       max(m) AS max_total_minutes
FROM r GROUP BY store_id
""")

HOURLY_ORDER_PROFILE_SQL = _q("""
SELECT o.store_id, CAST(isodow(m.submitted_at) - 1 AS INTEGER) AS day_of_week, CAST(hour(m.submitted_at) AS INTEGER) AS hour, count(*) AS orders
FROM milestones m JOIN fact_orders o USING (order_id) WHERE m.submitted_at IS NOT NULL GROUP BY ALL
""")

BASKET_SIZE_BY_STORE_SQL = _q("""
, per AS (SELECT order_id, count(*) AS lines, sum(price) AS value FROM fact_order_items GROUP BY 1)
SELECT o.store_id, count(*) AS orders_with_lines, sum(lines) AS lines, sum(lines) / count(*) AS avg_lines_per_order,
       CAST(coalesce(sum(value), 0) AS DOUBLE) / count(*) AS avg_basket_value
FROM per JOIN fact_orders o USING (order_id) GROUP BY ALL
""")

ORDER_AMOUNT_RECONCILIATION_SQL = _q("""
, per AS (SELECT order_id, sum(price) AS lines_total, count(*) AS line_count FROM fact_order_items GROUP BY 1)
SELECT order_id, o.subtotal, per.lines_total, per.line_count, o.subtotal - per.lines_total AS difference
FROM per JOIN fact_orders o USING (order_id)
""")

ITEM_REVENUE_BY_MONTH_SQL = _q("""
SELECT o.year, o.month, i.item_name, count(*) AS units, count(DISTINCT l.order_id) AS orders, sum(l.price) AS revenue
FROM fact_order_items l JOIN cal_orders o USING (order_id) JOIN dim_items i USING (item_id) GROUP BY o.year, o.month, i.item_id, i.item_name
""")

MEMBER_LIFETIME_VALUE_SQL = _q("""
SELECT m.member_id, m.membership_type, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS total_orders, sum(total) AS gross_revenue, count(DISTINCT year(order_date) * 12 + month(order_date)) AS active_months
FROM fact_orders o JOIN dim_members m USING (member_id) GROUP BY ALL
""")

REVENUE_BY_CAMPAIGN_AUDIENCE_SQL = _q("""
SELECT c.target_audience, sum(total) AS gross_revenue, count(*) AS total_orders, CAST(sum(total) AS DOUBLE) / count(*) AS average_order_value
FROM fact_orders o JOIN dim_campaigns c USING (campaign_id) GROUP BY ALL
""")

CAMPAIGN_WINDOW_COMPLIANCE_SQL = _q("""
SELECT c.campaign_id, count(*) AS orders,
       count(*) FILTER (WHERE o.order_date BETWEEN c.campaign_start_date AND c.campaign_end_date) AS in_window,
       count(*) FILTER (WHERE o.store_id = c.store_id) AS at_campaign_store,
       count(*) FILTER (WHERE o.order_date BETWEEN c.campaign_start_date AND c.campaign_end_date AND o.store_id = c.store_id) AS compliant,
       sum(total) AS revenue
FROM fact_orders o JOIN dim_campaigns c USING (campaign_id) WHERE c.campaign_id <> 'NONE' GROUP BY ALL
""")

MEMBERSHIP_TIER_MONTHLY_REVENUE_SQL = _q("""
SELECT year, month, m.membership_type, count(DISTINCT member_id) AS members, count(*) AS total_orders, sum(total) AS gross_revenue
FROM cal_orders o JOIN dim_members m USING (member_id) GROUP BY ALL
""")

TOP_MEMBERS_BY_STORE_SQL = _q("""
, s AS (SELECT store_id, member_id, sum(total) AS spent FROM fact_orders JOIN dim_members USING (member_id) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id ORDER BY spent DESC) AS INTEGER) AS spend_rank FROM s WHERE spent IS NOT NULL)
SELECT * FROM r WHERE spend_rank <= 3
""")

PREFERENCE_COUNTS_BY_TIER_SQL = _q("""
SELECT m.membership_type, p.preference_description, count(DISTINCT member_id) AS members, count(*) AS preference_rows
FROM dim_member_preferences p JOIN dim_members m USING (member_id) GROUP BY ALL
""")

ORDERS_OUTSIDE_MEMBERSHIP_SQL = _q("""
SELECT * FROM (
  SELECT o.order_id, member_id, o.order_date, m.join_date, m.expiration_date,
         CASE WHEN o.order_date < m.join_date THEN 'before_join' WHEN o.order_date > m.expiration_date THEN 'after_expiry' END AS position
  FROM fact_orders o JOIN dim_members m USING (member_id)) WHERE position IS NOT NULL
""")

REPEAT_CUSTOMER_RATE_BY_MONTH_SQL = _q("""
, mm AS (SELECT DISTINCT member_id, year * 12 + month - 1 AS m FROM cal_orders JOIN dim_members USING (member_id)),
f AS (SELECT *, min(m) OVER (PARTITION BY member_id) AS first_m FROM mm)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, count(*) AS ordering_members,
       count(*) FILTER (WHERE m > first_m) AS returning_members, count(*) FILTER (WHERE m = first_m) AS new_members
FROM f GROUP BY m
""")

MEMBER_COHORT_RETENTION_SQL = _q("""
, mm AS (SELECT DISTINCT member_id, year * 12 + month - 1 AS m FROM cal_orders JOIN dim_members USING (member_id)),
f AS (SELECT *, min(m) OVER (PARTITION BY member_id) AS first_m FROM mm),
sizes AS (SELECT first_m, count(*) AS cohort_size FROM f WHERE m = first_m GROUP BY 1)
SELECT printf('%04d-%02d', f.first_m // 12, f.first_m % 12 + 1) AS cohort_month, CAST(m - f.first_m AS INTEGER) AS months_since_first,
       any_value(cohort_size) AS cohort_size, count(*) AS active_members
FROM f JOIN sizes USING (first_m) GROUP BY f.first_m, m - f.first_m
""")

ACTIVE_MEMBERS_BY_MONTH_SQL = _q("""
, months AS (SELECT CAST(d AS DATE) AS month_start, CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
             FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d))
SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month, membership_type, count(*) AS active_members
FROM months JOIN dim_members ON join_date <= month_end AND expiration_date >= month_start AND expiration_date >= join_date
GROUP BY ALL
""")

DORMANT_MEMBERS_SQL = _q("""
, ref AS (SELECT max(order_date) AS d FROM cal_orders),
last AS (SELECT member_id, max(order_date) AS last_order_date FROM fact_orders WHERE member_id IS NOT NULL GROUP BY 1)
SELECT m.member_id, m.membership_type, l.last_order_date
FROM dim_members m, ref LEFT JOIN last l ON l.member_id = m.member_id
WHERE m.expiration_date >= ref.d
  AND NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.member_id = m.member_id AND o.order_date BETWEEN ref.d - INTERVAL 89 DAY AND ref.d)
""")

APPROX_DISTINCT_MEMBERS_BY_STORE_MONTH_SQL = _q("""
SELECT store_id, year, month, count(DISTINCT member_id) AS members_estimate, count(*) AS orders
FROM cal_orders WHERE member_id IS NOT NULL GROUP BY ALL
""")

ITEM_PAIR_AFFINITY_SQL = f"""
WITH l AS (
  SELECT DISTINCT {nz('OrderID')} AS o, {nz('ItemName')} AS i FROM raw_order_items
  WHERE {nz('OrderID')} IS NOT NULL AND {nz('ItemName')} IS NOT NULL),
s AS (SELECT i, count(*) AS n FROM l GROUP BY i)
SELECT a.i AS item_a, b.i AS item_b, count(*) AS orders_both, any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b
FROM l a JOIN l b ON a.o = b.o AND a.i < b.i JOIN s sa ON sa.i = a.i JOIN s sb ON sb.i = b.i
GROUP BY a.i, b.i
"""

BUILD_MEMBER_HISTORY_SQL = _q("""
, rows_in_order AS (
  SELECT *, row_number() OVER w AS n,
         (member_name, membership_type, join_date, expiration_date) IS DISTINCT FROM
         lag((member_name, membership_type, join_date, expiration_date)) OVER w AS changed
  FROM members_valid WHERE member_id IS NOT NULL AND join_date IS NOT NULL AND expiration_date IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY feed_row))
SELECT member_id, row_number() OVER w AS version, member_name, membership_type, join_date, expiration_date,
       feed_row AS from_feed_row, lead(feed_row) OVER w AS to_feed_row
FROM rows_in_order WHERE n = 1 OR changed WINDOW w AS (PARTITION BY member_id ORDER BY feed_row)
""".replace("\n, rows", ", rows", 1))

APPLY_ORDER_CORRECTIONS_SQL = _q(f"""
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_row DESC) AS back, count(*) OVER (PARTITION BY order_id) AS deliveries
  FROM orders_valid WHERE order_id IS NOT NULL AND order_date IS NOT NULL)
SELECT n.order_id, n.member_id, n.store_id, n.campaign_id, n.order_date, {sql_money('n.subtotal_text')} AS subtotal,
       {sql_money('n.total_text')} AS total, o.total AS first_total, n.deliveries
FROM numbered n JOIN fact_orders o USING (order_id) WHERE back = 1
""".replace("\n, numbered", ", numbered", 1))

CAMPAIGN_UPLIFT_BY_STORE_SQL = _q("""
, sides AS (
  SELECT c.campaign_id, c.store_id, count(*) FILTER (WHERE i) AS inside_orders, count(*) FILTER (WHERE NOT i) AS outside_orders,
         CAST(sum(total) FILTER (WHERE i) AS DOUBLE) AS inside_sum, CAST(sum(total) FILTER (WHERE NOT i) AS DOUBLE) AS outside_sum
  FROM (SELECT c.campaign_id, c.store_id, o.total, o.order_date BETWEEN c.campaign_start_date AND c.campaign_end_date AS i
        FROM dim_campaigns c JOIN fact_orders o ON o.store_id = c.store_id WHERE c.campaign_id <> 'NONE') c
  GROUP BY ALL)
SELECT campaign_id, store_id, inside_orders, outside_orders, inside_sum / inside_orders AS inside_revenue_per_order,
       outside_sum / outside_orders AS outside_revenue_per_order,
       (inside_sum / inside_orders) / nullif(outside_sum / outside_orders, 0) AS uplift
FROM sides
""".replace("\n, sides", ", sides", 1))

_SPACES = "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"


def _tidy(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^{_SPACES}|{_SPACES}$', '', 'g')), '')"


RECOVER_ORPHAN_KEYS_SQL = f"""
WITH orphans AS (SELECT * FROM ({CHECK_FOREIGN_KEYS_SQL}) WHERE child NOT IN ('fact_orders.order_date', 'fact_order_items.item_id')),
{WAREHOUSE_CTES.strip()},
parents AS (
  SELECT 'member_id' AS name, member_id AS key FROM dim_members UNION ALL SELECT 'store_id', store_id FROM dim_stores
  UNION ALL SELECT 'campaign_id', campaign_id FROM dim_campaigns UNION ALL SELECT 'order_id', order_id FROM fact_orders)
SELECT child, orphan_value, child_rows, count(*) AS candidates, CASE WHEN count(*) = 1 THEN min(key) END AS parent_key
FROM orphans JOIN parents ON split_part(child, '.', 2) = name AND {_tidy('orphan_value')} = {_tidy('key')}
GROUP BY ALL
"""

STORE_PEAK_OPEN_ORDERS_SQL = _q("""
, spans AS (
  SELECT store_id, order_id, submitted_at AS s, least(delivered_at, cancelled_at) AS e FROM milestones JOIN fact_orders USING (order_id)
  WHERE least(delivered_at, cancelled_at) > submitted_at),
parts AS (
  SELECT store_id, order_id, CAST(d AS DATE) AS day, greatest(s, d) AS s, e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s)::TIMESTAMP, e, INTERVAL 1 DAY)) AS d FROM spans) WHERE d < e),
moments AS (
  SELECT a.store_id, a.day, a.s, count(DISTINCT b.order_id) AS n
  FROM (SELECT DISTINCT store_id, day, s FROM parts) a JOIN parts b ON a.store_id = b.store_id AND a.day = b.day AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL)
SELECT store_id, day, max(n) AS peak_open_orders, arg_min(s, (-n, s)) AS peak_at FROM moments GROUP BY ALL
""")

_DISH = f"lower(regexp_replace(regexp_replace(item_name, '^{_SPACES}|{_SPACES}$', '', 'g'), '{_SPACES}', ' ', 'g'))"

MERGE_ITEM_VARIANTS_SQL = _q(f"""
, sold AS (
  SELECT i.item_id, i.item_name, {_DISH.replace('item_name', 'i.item_name')} AS dish, count(l.order_item_id) AS n, sum(l.price) AS revenue
  FROM dim_items i LEFT JOIN fact_order_items l USING (item_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dish ORDER BY n DESC, item_id) AS place FROM sold)
SELECT max(item_id) FILTER (WHERE place = 1) AS item_id, max(item_name) FILTER (WHERE place = 1) AS item_name,
       count(*) AS merged_items, sum(n) AS lines, sum(revenue) AS revenue
FROM ranked GROUP BY dish
""")


def _profile(feed: str, column: str) -> str:
    cells = f"SELECT {nz(column)} AS v FROM {feed}"
    form = "regexp_replace(regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')"
    top = lambda what, value: f"(SELECT {what} FROM ({cells}) WHERE v IS NOT NULL GROUP BY {value} ORDER BY count(*) DESC, {value} LIMIT 1)"
    return f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS missing_cells, count(DISTINCT v) AS distinct_values,
       min(length(v)) AS min_length, max(length(v)) AS max_length, {top('v', 'v')} AS top_value, coalesce({top('count(*)', 'v')}, 0) AS top_value_cells,
       count(DISTINCT {form}) AS formats, {top(form, form)} AS top_format, coalesce({top('count(*)', form)}, 0) AS top_format_cells
FROM ({cells})"""


PROFILE_FEEDS_SQL = " UNION ALL ".join(_profile(feed, column) for feed, columns in FEED_COLUMNS.items() for column in columns)
