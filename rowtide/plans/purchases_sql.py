"""DuckDB SQL reference queries for the purchase jobs."""

from rowtide.plans.common_sql import ORDER_DAY

RETURNS_MATCHING = f"""
WITH lines AS (SELECT *, {ORDER_DAY} AS day FROM source_dump)
SELECT returned.id AS return_id, returned.customerno, returned.productno,
    -returned.quantity AS returned_quantity, bought.id AS purchase_id,
    bought.quantity AS purchased_quantity, (returned.day - bought.day)::INT AS days_between
FROM lines returned
LEFT JOIN lines bought ON bought.customerno = returned.customerno
    AND bought.productno = returned.productno AND bought.quantity > 0 AND bought.day <= returned.day
WHERE returned.quantity < 0
QUALIFY row_number() OVER (PARTITION BY returned.id ORDER BY bought.day DESC, bought.id DESC) = 1
"""

_BASKET_CTES = """
members AS (
    SELECT DISTINCT transactionno, productno FROM source_dump
    WHERE transactionno IS NOT NULL AND productno IS NOT NULL AND quantity > 0
),
products AS (SELECT productno, count(*) AS baskets FROM members GROUP BY productno),
pairs AS (
    SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (
        SELECT a.productno AS product_a, b.productno AS product_b, count(*) AS together
        FROM members a JOIN members b USING (transactionno)
        WHERE a.productno < b.productno GROUP BY ALL HAVING together >= 3
    )
    JOIN products a ON a.productno = product_a JOIN products b ON b.productno = product_b
)"""
_BASKET_COUNT = "(SELECT count(DISTINCT transactionno) FROM members)"

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKET_CTES} SELECT *, together * {_BASKET_COUNT} / (baskets_a * baskets_b) AS lift FROM pairs
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_BASKET_CTES},
links AS (
    SELECT unnest([product_a, product_b]) AS a, unnest([product_b, product_a]) AS b
    FROM pairs WHERE 10 * together >= baskets_a + baskets_b - together
),
reach(productno, other) AS (
    SELECT productno, productno FROM products
    UNION
    SELECT productno, b FROM reach JOIN links ON a = other
)
SELECT productno, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY productno
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKET_CTES},
held(transactionno, items) AS (
    SELECT DISTINCT transactionno, []::BIGINT[] FROM members
    UNION ALL
    SELECT transactionno, list_append(items, productno)
    FROM held JOIN members USING (transactionno) WHERE len(items) = 0 OR productno > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, productno) >= greatest(5, {_BASKET_COUNT} / 200)
)
SELECT items AS products, len(items)::INT AS set_size, count(*) AS baskets,
    count(*) / {_BASKET_COUNT} AS support
FROM held WHERE len(items) > 0 GROUP BY items
"""
