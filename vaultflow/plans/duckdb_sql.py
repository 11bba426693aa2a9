"""Reference SQL for DuckDB: the same results written as plain SQL over the raw tables.

Each constant is one job's result computed independently of the Spark code:
messages are decoded with DuckDB's JSON functions and states are rebuilt with
``ROW_NUMBER``.  The tests run these over the same Parquet tables, registered
as views under their own names, and compare.  The column lists are generated
from the source model; the logic is written out below.
"""

from __future__ import annotations

from vaultflow.model import (
    DATE,
    HEARTBEAT_TOPIC,
    INT,
    SOURCE_TABLES,
    TEXT,
    TS,
    SourceTable,
    wire_columns,
)

_TOPICS = ", ".join(f"'{t.topic}'" for t in SOURCE_TABLES)
_DUMP_AT = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"


def _column_ok(table: SourceTable, name: str, kind: str) -> str:
    jt = f"json_type(img, '$.{name}')"
    if kind == TEXT:
        ok = f"{jt} = 'VARCHAR'"
    else:
        ok = f"({jt} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(img, '$.{name}') AS BIGINT) IS NOT NULL)"
        if kind == INT:
            ok = f"({ok} AND TRY_CAST(json_extract_string(img, '$.{name}') AS INTEGER) IS NOT NULL)"
    if name not in table.key:
        ok = f"({ok} OR (op = 'd' AND {jt} = 'NULL'))"
    return f"coalesce({ok}, false)"


def _table_ok(table: SourceTable) -> str:
    checks = " AND ".join(_column_ok(table, n, k) for n, k in table.columns)
    return f"(table_name = '{table.name}' AND {checks})"


def _entity_key(table: SourceTable) -> str:
    parts = ", ".join(f"json_extract_string(img, '$.{k}')" for k in table.key)
    return f"WHEN table_name = '{table.name}' THEN concat_ws('|', {parts})"


_WIRE = wire_columns()
_WIRE_SELECT = ",\n    ".join(
    f"json_extract_string(img, '$.{n}') AS {n}" if k == TEXT else f"TRY_CAST(json_extract_string(img, '$.{n}') AS BIGINT) AS {n}"
    for n, k in _WIRE
)

# Every distinct message of the table and heartbeat topics with its rejection reason (null when valid).
MESSAGES_CLASSIFIED_CTE = f"""
dm AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS arrival_ts, any_value(value) AS value
  FROM cdc_messages WHERE topic IN ({_TOPICS}, '{HEARTBEAT_TOPIC}')
  GROUP BY topic, "partition", "offset"
),
dt AS (SELECT *, TRY(decode(value)) AS txt FROM dm),
dj AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS js FROM dt),
dp AS (
  SELECT *,
    json_extract_string(js, '$.payload.op') AS op,
    json_type(js, '$.payload') AS ptype,
    CASE WHEN json_extract_string(js, '$.payload.op') = 'd' THEN json_extract(js, '$.payload.before')
         ELSE json_extract(js, '$.payload.after') END AS img,
    CASE WHEN topic LIKE 'postgres.public.%' THEN substr(topic, 17) END AS table_name,
    TRY_CAST(json_extract_string(js, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms
  FROM dj
),
dc AS (
  SELECT *,
    CASE WHEN topic = '{HEARTBEAT_TOPIC}' THEN 'heartbeat'
         WHEN value IS NULL THEN 'tombstone'
         WHEN txt IS NULL THEN 'not_utf8'
         WHEN js IS NULL THEN 'bad_json'
         WHEN NOT coalesce(ptype = 'OBJECT' AND op IN ('c', 'r', 'u', 'd') AND (
           {" OR ".join(_table_ok(t) for t in SOURCE_TABLES)}
         ), false) THEN 'bad_event'
    END AS reason
  FROM dp
),
ev AS (
  SELECT topic, "partition", "offset", table_name, op,
    CASE {" ".join(_entity_key(t) for t in SOURCE_TABLES)} END AS entity_key,
    timezone('UTC', epoch_ms(ts_ms)) AS commit_ts,
    arrival_ts,
    {_WIRE_SELECT}
  FROM dc WHERE reason IS NULL
)"""


def _typed(table: SourceTable, name: str) -> str:
    kind = table.kind(name)
    if kind == DATE:
        return f"(DATE '1970-01-01' + CAST({name} AS INTEGER)) AS {name}"
    if kind == TS:
        return f"make_timestamp({name}) AS {name}"
    if kind == INT:
        return f"CAST({name} AS INTEGER) AS {name}"
    return name


def feed_cte(table: SourceTable, cte: str | None = None, event_filter: str = "true") -> str:
    """Dump rows (distinct) then valid events of one table, typed, with their order columns."""
    cols = ", ".join(table.column_names)
    typed = ", ".join(_typed(table, c) for c in table.column_names)
    return f"""
{cte or 'feed_' + table.name} AS (
  SELECT {cols}, 'r' AS op, 0 AS src, {_DUMP_AT} AS commit_ts, CAST(NULL AS BIGINT) AS off, CAST(NULL AS INTEGER) AS part,
         CAST(NULL AS TIMESTAMPTZ) AS arrival_ts
  FROM (SELECT DISTINCT {cols} FROM {table.name})
  UNION ALL
  SELECT {typed}, op, 1, commit_ts, "offset", "partition", arrival_ts FROM ev WHERE table_name = '{table.name}' AND ({event_filter})
)"""


def state_cte(table: SourceTable, suffix: str = "", event_filter: str = "true") -> str:
    """The state rule: last row per key in event order; deleted keys dropped."""
    feed = f"feed_{table.name}{suffix}"
    key = ", ".join(table.key)
    cols = ", ".join(table.column_names)
    return feed_cte(table, feed, event_filter) + f""",
state_{table.name}{suffix} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src DESC, commit_ts DESC, off DESC, part DESC) AS rn
    FROM {feed}
  ) WHERE rn = 1 AND op <> 'd'
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _by_name(name: str) -> SourceTable:
    return next(t for t in SOURCE_TABLES if t.name == name)


_P, _I, _PR, _C, _CU, _S, _PC = (
    _by_name("purchases"),
    _by_name("purchase_items"),
    _by_name("products"),
    _by_name("categories"),
    _by_name("customers"),
    _by_name("stores"),
    _by_name("price_change"),
)

SALES_LINES_CTE = (
    state_cte(_I)
    + ","
    + state_cte(_P)
    + ","
    + state_cte(_PR)
    + """,
lines AS (
  SELECT i.purchase_id, i.product_id, h.store_id, h.customer_id, h.purchase_date, h.purchase_payment_type,
         p.category_id, i.product_count, i.product_price, i.product_count * i.product_price AS amount
  FROM state_purchase_items i JOIN state_purchases h USING (purchase_id)
  LEFT JOIN state_products p USING (product_id)
)"""
)

DECODE_CHANGE_MESSAGES = _with(MESSAGES_CLASSIFIED_CTE) + """
SELECT topic, "partition", "offset", table_name, op, entity_key, commit_ts, arrival_ts FROM ev"""

QUARANTINE_BAD_MESSAGES = _with(MESSAGES_CLASSIFIED_CTE) + """
SELECT topic, "partition", "offset", reason, arrival_ts FROM dc WHERE reason IS NOT NULL"""

CURRENT_CUSTOMERS = _with(MESSAGES_CLASSIFIED_CTE, state_cte(_CU)) + "\nSELECT * FROM state_customers"

CURRENT_STORES = _with(MESSAGES_CLASSIFIED_CTE, state_cte(_S)) + "\nSELECT * FROM state_stores"

PURCHASES_AS_OF = _with(
    MESSAGES_CLASSIFIED_CTE, state_cte(_P, event_filter="commit_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'")
) + "\nSELECT * FROM state_purchases"

CURRENT_SALES_LINES = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + "\nSELECT * FROM lines"

CURRENT_PRODUCTS = _with(MESSAGES_CLASSIFIED_CTE, state_cte(_PR), state_cte(_PC)) + """
SELECT p.product_id, p.category_id, p.manufacturer_id, p.product_name, p.product_picture_url,
       p.product_description, p.product_age_restriction, CAST(lp.new_price AS DECIMAL(18,2)) AS current_price, lp.price_change_ts AS price_since
FROM state_products p LEFT JOIN (
  SELECT product_id, new_price, price_change_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_change_ts DESC) AS rn FROM state_price_change
  ) WHERE rn = 1
) lp USING (product_id)"""

STORE_CATEGORY_GMV = """
SELECT h.store_id, p.category_id, sum(i.product_count * i.product_price) AS sales_sum
FROM (SELECT DISTINCT * FROM purchase_items) i
JOIN (SELECT DISTINCT purchase_id, store_id FROM purchases) h USING (purchase_id)
JOIN (SELECT DISTINCT product_id, category_id FROM products) p USING (product_id)
GROUP BY ALL"""

CUSTOMER_GMV_SHARE = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS customer_gmv FROM lines GROUP BY customer_id)
SELECT customer_id, customer_gmv,
       CAST(customer_gmv AS DOUBLE) / ((SELECT sum(CAST(customer_gmv AS DOUBLE)) FROM t) + 0.001) AS share
FROM t"""

CUSTOMER_FAVOURITE_CATEGORY = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE, state_cte(_C)) + """,
s AS (
  SELECT l.customer_id, c.category_name, sum(l.amount) AS category_spend
  FROM lines l JOIN state_categories c USING (category_id) GROUP BY ALL
)
SELECT customer_id, category_name AS customer_category, category_spend FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY category_spend DESC, category_name) AS rn FROM s
) WHERE rn = 1"""

CUSTOMER_PERCENTILE_GROUPS = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS customer_gmv FROM lines GROUP BY customer_id),
r AS (SELECT *, cume_dist() OVER (ORDER BY customer_gmv) AS p FROM t)
SELECT customer_id, customer_gmv, p,
  CASE WHEN p > 0.95 THEN '5' WHEN p > 0.9 THEN '10' WHEN p > 0.75 THEN '25' WHEN p > 0.5 THEN '50' ELSE '50+' END
    AS customer_group
FROM r"""

CATEGORY_GMV_BACKFILL = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE, state_cte(_C)) + """,
names AS (
  SELECT DISTINCT c.category_name FROM state_categories c
  WHERE EXISTS (SELECT 1 FROM state_products p WHERE p.category_id = c.category_id)
),
days AS (SELECT CAST(d AS DATE) AS business_date FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
sales AS (
  SELECT CAST(l.purchase_date AS DATE) AS business_date, c.category_name, sum(l.amount) AS gmv
  FROM lines l JOIN state_categories c USING (category_id) GROUP BY ALL
)
SELECT TIMESTAMPTZ '2026-07-01 04:55:00+00' AS created_at, d.business_date, n.category_name,
       CAST(coalesce(s.gmv, 0) AS DECIMAL(18,2)) AS category_gmv
FROM days d CROSS JOIN names n LEFT JOIN sales s USING (business_date, category_name)"""

STORE_DAILY_GMV = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """
SELECT store_id, CAST(purchase_date AS DATE) AS sales_date, count(DISTINCT purchase_id) AS purchases,
       sum(amount) AS amount, sum(amount) / count(DISTINCT purchase_id) AS avg_basket
FROM lines GROUP BY ALL"""

BY_QUERY = {
    "decode_change_messages": DECODE_CHANGE_MESSAGES,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "current_customers": CURRENT_CUSTOMERS,
    "current_stores": CURRENT_STORES,
    "purchases_as_of": PURCHASES_AS_OF,
    "current_sales_lines": CURRENT_SALES_LINES,
    "current_products": CURRENT_PRODUCTS,
    "store_category_gmv": STORE_CATEGORY_GMV,
    "customer_gmv_share": CUSTOMER_GMV_SHARE,
    "customer_favourite_category": CUSTOMER_FAVOURITE_CATEGORY,
    "customer_percentile_groups": CUSTOMER_PERCENTILE_GROUPS,
    "category_gmv_backfill": CATEGORY_GMV_BACKFILL,
    "store_daily_gmv": STORE_DAILY_GMV,
}


# ---------------------------------------------------------------------------
# Hubs and links


def _framed(*cols: str) -> str:
    parts = ", ".join(
        f"coalesce(CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR), '~')" for c in cols
    )
    return f"md5(concat_ws('|', {parts}))"


_ARRIVAL_DAY = "CAST(timezone('UTC', arrival_ts) AS DATE)"


def hub_sql(pk: str, id_col: str, tables: list[str]) -> str:
    """One row per business id among the dump rows and events of the tables, with the earliest load date."""
    parts = []
    for t in tables:
        parts.append(f"SELECT {id_col} AS id, DATE '2026-03-01' AS load_date FROM {t}")
        parts.append(f"SELECT {id_col} AS id, {_ARRIVAL_DAY} AS load_date FROM ev WHERE table_name = '{t}'")
    union = "\n  UNION ALL ".join(parts)
    return _with(MESSAGES_CLASSIFIED_CTE, f"\nids AS (\n  {union}\n)") + f"""
SELECT md5(CAST(id AS VARCHAR)) AS {pk}, id AS {id_col}, min(load_date) AS load_date, '3NF' AS record_source
FROM ids WHERE id IS NOT NULL GROUP BY id"""


def link_sql(table: str, pk: str, a: str, b: str, a_pk: str, b_pk: str) -> str:
    """One row per (a, b) pair of dump rows and non-delete events, with the earliest load date."""
    pairs = (
        f"SELECT {a} AS a, {b} AS b, DATE '2026-03-01' AS load_date FROM {table}\n  UNION ALL "
        f"SELECT {a}, {b}, {_ARRIVAL_DAY} FROM ev WHERE table_name = '{table}' AND op <> 'd'"
    )
    return _with(MESSAGES_CLASSIFIED_CTE, f"\npairs AS (\n  {pairs}\n)") + f"""
SELECT {_framed('a', 'b')} AS {pk}, md5(CAST(a AS VARCHAR)) AS {a_pk}, md5(CAST(b AS VARCHAR)) AS {b_pk},
       a AS {a}, b AS {b}, min(load_date) AS load_date, '3NF' AS record_source
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b"""


HUB_CATEGORIES = hub_sql("category_pk", "category_id", ["categories"])
HUB_MANUFACTURERS = hub_sql("manufacturer_pk", "manufacturer_id", ["manufacturers"])
HUB_PRODUCTS = hub_sql("product_pk", "product_id", ["products"])
HUB_STORES = hub_sql("store_pk", "store_id", ["stores"])
HUB_CUSTOMERS = hub_sql("customer_pk", "customer_id", ["customers"])
HUB_PURCHASES = hub_sql("purchase_pk", "purchase_id", ["purchases", "purchase_items"])
HUB_DELIVERIES = hub_sql("delivery_pk", "delivery_id", ["deliveries"])
LINK_PRODUCT_CATEGORY = link_sql("products", "link_product_category_pk", "product_id", "category_id", "product_pk", "category_pk")
LINK_PRODUCT_MANUFACTURE = link_sql(
    "products", "link_product_manufacture_pk", "product_id", "manufacturer_id", "product_pk", "manufacturer_pk"
)
LINK_PRODUCT_DELIVERY = link_sql("deliveries", "link_product_delivery_pk", "product_id", "delivery_id", "product_pk", "delivery_pk")
LINK_PURCHASE_STORE = link_sql("purchases", "link_store_purchase_pk", "store_id", "purchase_id", "store_pk", "purchase_pk")
LINK_PURCHASE_CUSTOMER = link_sql(
    "purchases", "link_customer_purchase_pk", "purchase_id", "customer_id", "purchase_pk", "customer_pk"
)
LINK_PURCHASE_PRODUCT = link_sql(
    "purchase_items", "link_product_purchase_pk", "product_id", "purchase_id", "product_pk", "purchase_pk"
)

BY_QUERY.update(
    {
        "hub_categories": HUB_CATEGORIES,
        "hub_manufacturers": HUB_MANUFACTURERS,
        "hub_products": HUB_PRODUCTS,
        "hub_stores": HUB_STORES,
        "hub_customers": HUB_CUSTOMERS,
        "hub_purchases": HUB_PURCHASES,
        "hub_deliveries": HUB_DELIVERIES,
        "link_product_category": LINK_PRODUCT_CATEGORY,
        "link_product_manufacture": LINK_PRODUCT_MANUFACTURE,
        "link_product_delivery": LINK_PRODUCT_DELIVERY,
        "link_purchase_store": LINK_PURCHASE_STORE,
        "link_purchase_customer": LINK_PURCHASE_CUSTOMER,
        "link_purchase_product": LINK_PURCHASE_PRODUCT,
    }
)

# ---------------------------------------------------------------------------
# Analytics over the current state

_D = _by_name("deliveries")
_M = _by_name("manufacturers")

MANUFACTURER_MONTHLY_GMV = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE, state_cte(_M)) + """
SELECT p.manufacturer_id, CAST(date_trunc('month', l.purchase_date) AS DATE) AS month_start,
       any_value(m.manufacturer_name) AS manufacturer_name, sum(l.amount) AS amount, sum(l.product_count) AS units
FROM lines l JOIN state_products p USING (product_id)
LEFT JOIN state_manufacturers m ON m.manufacturer_id = p.manufacturer_id
GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """
SELECT category_id, rank, product_id, amount FROM (
  SELECT category_id, product_id, sum(amount) AS amount,
         CAST(row_number() OVER (PARTITION BY category_id ORDER BY sum(amount) DESC, product_id) AS INTEGER) AS rank
  FROM lines WHERE category_id IS NOT NULL GROUP BY category_id, product_id
) WHERE rank <= 10"""

STORE_PRODUCT_STOCK_BALANCE = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE, state_cte(_D)) + """,
dl AS (SELECT store_id, product_id, sum(product_count) AS delivered FROM state_deliveries GROUP BY ALL),
sl AS (SELECT store_id, product_id, sum(product_count) AS sold FROM lines GROUP BY ALL)
SELECT coalesce(dl.store_id, sl.store_id) AS store_id, coalesce(dl.product_id, sl.product_id) AS product_id,
       CAST(coalesce(delivered, 0) AS BIGINT) AS delivered, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(delivered, 0) - coalesce(sold, 0) AS BIGINT) AS balance
FROM dl FULL OUTER JOIN sl ON dl.store_id = sl.store_id AND dl.product_id = sl.product_id"""

PRICE_MISMATCH_LINES = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE, state_cte(_PC)) + """,
m AS (
  SELECT l.purchase_id, l.product_id, l.purchase_date, l.product_price,
         (SELECT max_by(pc.new_price, pc.price_change_ts) FROM state_price_change pc
          WHERE pc.product_id = l.product_id AND pc.price_change_ts <= l.purchase_date) AS list_price
  FROM lines l
)
SELECT purchase_id, product_id, purchase_date, product_price, list_price,
       CAST(product_price AS DOUBLE) / list_price AS ratio
FROM m WHERE list_price IS NULL OR list_price <> product_price"""

CUSTOMER_RFM_SCORES = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
m AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(purchase_date) AS DATE), DATE '2026-07-01') AS INTEGER) AS recency_days,
         count(DISTINCT purchase_id) AS frequency, sum(amount) AS monetary
  FROM lines GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM m m2 WHERE m2.recency_days > m.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM m m2 WHERE m2.frequency < m.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5.0 * (SELECT count(*) FROM m m2 WHERE m2.monetary < m.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM m"""

PAYMENT_MIX_BY_STORE_DAY = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
pa AS (SELECT purchase_id, sum(amount) AS amount FROM lines GROUP BY ALL)
SELECT h.store_id, CAST(h.purchase_date AS DATE) AS sales_date,
       lower(regexp_replace(h.purchase_payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type,
       count(*) AS purchases, CAST(coalesce(sum(pa.amount), 0) AS BIGINT) AS amount
FROM state_purchases h LEFT JOIN pa USING (purchase_id)
GROUP BY 1, 2, 3"""

BASKET_SIZE_DISTRIBUTION = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
pl AS (SELECT purchase_id, count(*) AS n, sum(product_count) AS units FROM lines GROUP BY ALL)
SELECT CAST(coalesce(pl.n, 0) AS INTEGER) AS lines, count(*) AS purchases, CAST(coalesce(sum(pl.units), 0) AS BIGINT) AS units
FROM state_purchases h LEFT JOIN pl USING (purchase_id)
GROUP BY 1"""

FIRST_PURCHASE_COHORTS = _with(MESSAGES_CLASSIFIED_CTE, state_cte(_P)) + """,
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS activity_month FROM state_purchases),
c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY ALL)
SELECT cohort_month, activity_month, CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since,
       count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2"""

PRODUCT_CO_PURCHASE_PAIRS = _with(MESSAGES_CLASSIFIED_CTE, SALES_LINES_CTE) + """,
d AS (SELECT DISTINCT purchase_id, product_id FROM lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
FROM d a JOIN d b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 20"""

BY_QUERY.update(
    {
        "manufacturer_monthly_gmv": MANUFACTURER_MONTHLY_GMV,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
        "store_product_stock_balance": STORE_PRODUCT_STOCK_BALANCE,
        "price_mismatch_lines": PRICE_MISMATCH_LINES,
        "customer_rfm_scores": CUSTOMER_RFM_SCORES,
        "payment_mix_by_store_day": PAYMENT_MIX_BY_STORE_DAY,
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
        "first_purchase_cohorts": FIRST_PURCHASE_COHORTS,
        "product_co_purchase_pairs": PRODUCT_CO_PURCHASE_PAIRS,
    }
)
