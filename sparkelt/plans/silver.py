"""Silver refresh: merge bronze into the slowly changing dimensions and the sales fact.

Changes are captured against silver's *current* rows on each table's match
columns, so a rerun finds nothing to do, each key yields at most one change,
and a sale whose dimension row is missing is simply captured again on the next
run.  Dimensions merge first; the fact then resolves its natural ids against
the refreshed dimensions' current rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.matching import null_safe_anti
from sparkelt.operators.changes import DELETE, INSERT, capture_keyed_changes, current_rows, keyed_diff, representative
from sparkelt.operators.scd import assign_surrogate_keys, max_key, scd_merge
from sparkelt.plans.bronze import bronze_from_job, sales_bronze
from sparkelt.plans.common import Job
from sparkelt.plans.concurrency import run_steps
from sparkelt.tables import CUSTOMERS, DIMENSIONS, PRODUCTS, SALES, SALES_LOOKUPS, SALES_SCD_COLUMNS, STORES, TableSpec

SALES_VALUES = ["product_id", "customer_id", "store_id", "t_date", "quantity"]


# ---------------------------------------------------------------- operators


def dimension_changes(bronze: DataFrame, scd: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes bringing a dimension's current rows to bronze's key set."""
    return capture_keyed_changes(bronze, scd, spec.match_cols, spec.names, "loaded_at").select(
        "action", *spec.names)


def sales_changes(bronze: DataFrame, sales_scd: DataFrame) -> DataFrame:
    """Changes bringing the fact's current rows to bronze's transactions.

    An ``INSERT`` carries the natural ids, date and quantity of the
    transaction's smallest bronze row; a ``DELETE`` carries only the id.
    """
    current = current_rows(sales_scd).select(
        "transaction_id", *[F.lit(None).cast(SALES.types[c]).alias(c) for c in SALES_VALUES])
    keyed = representative(bronze, ["transaction_id"], SALES_VALUES)
    return keyed_diff(keyed, current, ["transaction_id"], SALES_VALUES)


def dimension_lookup(scd: DataFrame, id_col: str, key_name: str) -> DataFrame:
    """One row per natural id of the current rows: its largest surrogate key."""
    return current_rows(scd).where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max("surrogate_key").alias(key_name))


def resolve_sales_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach the current dimension surrogate keys to sales by natural id (NULL when missing).

    Each lookup has one row per id, so a join never multiplies sales.
    Adaptive execution broadcasts small lookups from measured sizes and splits
    the partition of a dominant store.
    """
    out = sales
    for id_col, spec, key_name in SALES_LOOKUPS:
        out = out.join(dimension_lookup(dims[spec.entity], id_col, key_name), id_col, "left")
    return out


def unmatched(resolved: DataFrame) -> DataFrame:
    """Resolved sales inserts missing a dimension, naming the failing dimensions."""
    flags = [F.when(F.col(key).isNull(), F.lit(spec.entity.rstrip("s")))
             for _, spec, key in SALES_LOOKUPS]
    missing = F.concat_ws(",", *flags)
    return resolved.where(missing != "").select(
        "transaction_id", "customer_id", "product_id", "store_id", missing.alias("missing"))


def refresh_dimension(scd: DataFrame, changes: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    return scd_merge(scd.select(*spec.scd_columns), changes, spec.match_cols, now)


def resolved_inserts(changes: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The inserts of a sales change feed with the surrogate keys of their dimension rows."""
    return resolve_sales_keys(changes.where(F.col("action") == INSERT), dims)


def refresh_sales_fact(sales_scd: DataFrame, changes: DataFrame, inserts: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge sales changes into the fact; ``inserts`` are their ``resolved_inserts``.

    Inserts that miss a dimension are skipped.  The merge reads its feed several times, so large ones are best written out first.
    """
    applicable = inserts.where(
        reduce(lambda a, b: a & b, [F.col(key).isNotNull() for _, _, key in SALES_LOOKUPS]))
    feed = applicable.select(
        "action", "transaction_id", "product_surrogate_key", "customer_surrogate_key", "store_surrogate_key",
        "t_date", "quantity",
    ).unionByName(
        changes.where(F.col("action") == DELETE).select(
            "action", "transaction_id",
            *[F.lit(None).cast("bigint").alias(k) for k in
              ("product_surrogate_key", "customer_surrogate_key", "store_surrogate_key")],
            "t_date", "quantity",
        )
    )
    return scd_merge(sales_scd.select(*SALES_SCD_COLUMNS), feed, ["transaction_id"], now)


# ---------------------------------------------------------------- jobs


def _dimension_job(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    job = Job(spark, tables_dir)
    bronze = job.write(bronze_from_job(job, spec), "bronze", spec.bronze_table)
    changes = job.write(dimension_changes(bronze, job.table(spec.scd_table), spec), "silver_changes",
                        spec.scd_table)
    merged = refresh_dimension(job.table(spec.scd_table), changes, spec, job.clock.local)
    return job.write(merged, "silver", spec.scd_table)


def capture_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer changes silver must apply: new match keys and vanished current rows."""
    job = Job(spark, tables_dir)
    return dimension_changes(bronze_from_job(job, CUSTOMERS), job.table(CUSTOMERS.scd_table), CUSTOMERS)


def capture_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product changes silver must apply; a new price is a delete plus an insert."""
    job = Job(spark, tables_dir)
    return dimension_changes(bronze_from_job(job, PRODUCTS), job.table(PRODUCTS.scd_table), PRODUCTS)


def capture_store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store changes silver must apply; a renamed store is no change."""
    job = Job(spark, tables_dir)
    return dimension_changes(bronze_from_job(job, STORES), job.table(STORES.scd_table), STORES)


def capture_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact changes: bronze transactions without a current row, current rows missing from bronze."""
    job = Job(spark, tables_dir)
    return sales_changes(bronze_from_job(job, SALES), job.table(SALES.scd_table))


def assign_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys for customer versions new to silver, after the largest key in use."""
    job = Job(spark, tables_dir)
    scd = job.table(CUSTOMERS.scd_table)
    changes = dimension_changes(bronze_from_job(job, CUSTOMERS), scd, CUSTOMERS)
    fresh = null_safe_anti(changes.where(F.col("action") == INSERT).select(*CUSTOMERS.match_cols), scd,
                           CUSTOMERS.match_cols)
    return assign_surrogate_keys(fresh, CUSTOMERS.match_cols, max_key(scd)).select(
        "customer_id", "date_of_birth", "surrogate_key")


def refresh_silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the day's customer changes: close, reopen or add versions."""
    return _dimension_job(spark, tables_dir, CUSTOMERS)


def refresh_silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the day's product changes: close, reopen or add versions."""
    return _dimension_job(spark, tables_dir, PRODUCTS)


def refresh_silver_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the day's store changes: close, reopen or add versions."""
    return _dimension_job(spark, tables_dir, STORES)


def refresh_silver(job: Job, bronze: dict[str, DataFrame], silver: dict[str, DataFrame],
                   now: dt.datetime, layer: str = "silver", quarantine: bool = True) -> dict[str, DataFrame]:
    """Merge bronze into the four silver tables, dimensions first; write each one.

    Each table's change feed is written first: the merge reads it several
    times, and it documents what the run applied.  An empty bronze table means
    that nothing was ever loaded, and changes nothing in silver.
    """
    feeds = f"{layer}_changes"

    def known(changes: DataFrame, entity: str) -> DataFrame:
        return changes.limit(0) if bronze[entity].isEmpty() else changes

    def merge_dimension(spec: TableSpec) -> DataFrame:
        changes = known(dimension_changes(bronze[spec.entity], silver[spec.entity], spec), spec.entity)
        changes = job.write(changes, feeds, spec.scd_table)
        return job.write(refresh_dimension(silver[spec.entity], changes, spec, now), layer, spec.scd_table)

    out = run_steps({spec.entity: (lambda spec=spec: merge_dimension(spec)) for spec in DIMENSIONS})
    changes = job.write(known(sales_changes(bronze[SALES.entity], silver[SALES.entity]), SALES.entity), feeds, SALES.scd_table)
    inserts = job.write(resolved_inserts(changes, out), feeds, "resolved_sales")
    fact, skipped = refresh_sales_fact(silver[SALES.entity], changes, inserts, now), unmatched(inserts)
    writes = {SALES.entity: lambda: job.write(fact, layer, SALES.scd_table)}
    if quarantine:
        writes["skipped"] = lambda: job.write(skipped, "quarantine", "unmatched_sales")
    out.update(run_steps(writes))
    out.setdefault("skipped", skipped)
    return out


def _silver_inputs(job: Job) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    bronze = run_steps({spec.entity: (lambda spec=spec: job.write(bronze_from_job(job, spec), "bronze",
                                                                   spec.bronze_table))
                        for spec in DIMENSIONS})
    bronze[SALES.entity] = job.write(sales_bronze(job.table(SALES.stage_table), bronze[CUSTOMERS.entity]), "bronze",
                                     SALES.bronze_table)
    silver = {spec.entity: job.table(spec.scd_table) for spec in (*DIMENSIONS, SALES)}
    return bronze, silver


def refresh_silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the day's sales changes into the fact after refreshing the three dimensions."""
    job = Job(spark, tables_dir)
    bronze, silver = _silver_inputs(job)
    return refresh_silver(job, bronze, silver, job.clock.local)[SALES.entity]


def unmatched_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales inserts held back for retry because a dimension has no current row."""
    job = Job(spark, tables_dir)
    bronze, silver = _silver_inputs(job)
    return refresh_silver(job, bronze, silver, job.clock.local)["skipped"]


def lookup_sales_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze sales with natural ids swapped for the surrogate keys of current dimension rows.

    Every current row of a dimension with the id matches, so duplicated
    current rows multiply the sale, as an inner join does.
    """
    job = Job(spark, tables_dir)
    out = bronze_from_job(job, SALES)
    for id_col, spec, key_name in SALES_LOOKUPS:
        dim = current_rows(job.table(spec.scd_table)).select(
            F.col(id_col).alias("__id"), F.col("surrogate_key").alias(key_name))
        out = out.join(dim, out[id_col] == dim["__id"]).drop("__id")
    return out.select("transaction_id", "customer_surrogate_key", "product_surrogate_key",
                      "store_surrogate_key", "t_date", "quantity")


def silver_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows closed, reopened, added, skipped and unchanged by the day's silver refresh, per table."""
    job = Job(spark, tables_dir)
    bronze, silver = _silver_inputs(job)
    after = refresh_silver(job, bronze, silver, job.clock.local)
    skipped_sales = after["skipped"].select(F.count(F.lit(1))).scalar()
    frames = []
    for spec in (*DIMENSIONS, SALES):
        before = silver[spec.entity].select(
            "surrogate_key", F.col("current_flag_status").alias("__was"))
        joined = after[spec.entity].select("surrogate_key", "current_flag_status").join(
            before, "surrogate_key", "left")
        was, now = F.col("__was"), F.col("current_flag_status")
        closed = (was == "True") & (now == "False")
        reopened = (was == "False") & (now == "True")
        added = was.isNull()
        skipped = skipped_sales if spec is SALES else F.lit(0)
        frames.append(joined.agg(
            F.count(F.when(closed, 1)).alias("closed"),
            F.count(F.when(reopened, 1)).alias("reopened"),
            F.count(F.when(added, 1)).alias("added"),
            F.count(F.when(~F.coalesce(closed | reopened | added, F.lit(False)), 1)).alias("unchanged"),
        ).select(F.lit(spec.scd_table).alias("table_name"), "closed", "reopened", "added",
                 skipped.cast("bigint").alias("skipped"), "unchanged"))
    return reduce(lambda a, b: a.unionByName(b), frames).select(
        "table_name", *[F.col(c).cast("bigint") for c in ("closed", "reopened", "added", "skipped", "unchanged")])


# The same results stated in SQL (DuckDB) over the input tables; the tests compare the jobs with them.

def _bronze_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.names)
    return (f"SELECT {cols}, MAX(loaded_at) AS loaded_at FROM {spec.stage_table} "
            f"WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM {spec.stage_table}) "
            f"GROUP BY {cols}")


def _same(a: str, b: str, cols) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _dimension_changes_sql(spec: TableSpec) -> str:
    match = ", ".join(spec.match_cols)
    name = spec.name_col
    return f"""
WITH b AS ({_bronze_sql(spec)}),
     cur AS (SELECT * FROM {spec.scd_table} WHERE current_flag_status = 'True'),
     k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {match} ORDER BY loaded_at DESC, {name} ASC NULLS LAST) AS rn
           FROM b)
SELECT 'INSERT' AS action, {", ".join(spec.names)} FROM k
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM cur WHERE {_same("cur", "k", spec.match_cols)})
UNION ALL
SELECT 'DELETE' AS action, {", ".join(spec.names)} FROM cur
WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_same("b", "cur", spec.match_cols)})
"""


CAPTURE_CUSTOMER_CHANGES_SQL = _dimension_changes_sql(CUSTOMERS)
CAPTURE_PRODUCT_CHANGES_SQL = _dimension_changes_sql(PRODUCTS)
CAPTURE_STORE_CHANGES_SQL = _dimension_changes_sql(STORES)

_SALES_BRONZE_SQL = f"""
SELECT * FROM ({_bronze_sql(SALES)}) s
WHERE (customer_id NOT IN (SELECT customer_id FROM ({_bronze_sql(CUSTOMERS)}) c)) IS NOT TRUE
"""

CAPTURE_SALES_CHANGES_SQL = f"""
WITH b AS ({_SALES_BRONZE_SQL}),
     cur AS (SELECT * FROM sales_scd WHERE current_flag_status = 'True'),
     k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY product_id ASC NULLS LAST,
                  customer_id ASC NULLS LAST, store_id ASC NULLS LAST, t_date ASC NULLS LAST,
                  quantity ASC NULLS LAST) AS rn FROM b)
SELECT 'INSERT' AS action, transaction_id, product_id, customer_id, store_id, t_date, quantity FROM k
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.transaction_id IS NOT DISTINCT FROM k.transaction_id)
UNION ALL
SELECT 'DELETE', transaction_id, NULL, NULL, NULL, NULL, NULL FROM cur
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.transaction_id IS NOT DISTINCT FROM cur.transaction_id)
"""

ASSIGN_CUSTOMER_KEYS_SQL = f"""
WITH ch AS ({CAPTURE_CUSTOMER_CHANGES_SQL}),
     n AS (SELECT customer_id, date_of_birth FROM ch WHERE action = 'INSERT' AND NOT EXISTS (
             SELECT 1 FROM customer_scd s WHERE {_same("s", "ch", CUSTOMERS.match_cols)}))
SELECT customer_id, date_of_birth,
       (SELECT COALESCE(MAX(surrogate_key), 0) FROM customer_scd)
       + ROW_NUMBER() OVER (ORDER BY customer_id ASC NULLS FIRST, date_of_birth ASC NULLS FIRST) AS surrogate_key
FROM n
"""

LOOKUP_SALES_SURROGATE_KEYS_SQL = f"""
SELECT s.transaction_id, c.surrogate_key AS customer_surrogate_key, p.surrogate_key AS product_surrogate_key,
       st.surrogate_key AS store_surrogate_key, s.t_date, s.quantity
FROM ({_SALES_BRONZE_SQL}) s
JOIN customer_scd c ON s.customer_id = c.customer_id AND c.current_flag_status = 'True'
JOIN product_scd p ON s.product_id = p.product_id AND p.current_flag_status = 'True'
JOIN store_scd st ON s.store_id = st.store_id AND st.current_flag_status = 'True'
"""


def _refresh_dimension_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.names)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in spec.match_cols)
    now = "TIMESTAMP '2024-11-07 07:00:00'"
    return f"""
WITH ch AS ({_dimension_changes_sql(spec)}),
     reopen AS (SELECT MAX(s.surrogate_key) AS sk FROM {spec.scd_table} s
                WHERE s.current_flag_status = 'False'
                  AND EXISTS (SELECT 1 FROM ch WHERE ch.action = 'INSERT' AND {_same("s", "ch", spec.match_cols)})
                GROUP BY {", ".join("s." + c for c in spec.match_cols)}),
     closing AS (SELECT s.surrogate_key AS sk FROM {spec.scd_table} s
                 WHERE s.current_flag_status = 'True'
                   AND EXISTS (SELECT 1 FROM ch WHERE ch.action = 'DELETE' AND {_same("s", "ch", spec.match_cols)})),
     fresh AS (SELECT {cols} FROM ch WHERE ch.action = 'INSERT'
               AND NOT EXISTS (SELECT 1 FROM {spec.scd_table} s WHERE {_same("s", "ch", spec.match_cols)}))
SELECT surrogate_key, {cols},
       CASE WHEN surrogate_key IN (SELECT sk FROM reopen) THEN {now} ELSE start_time END AS start_time,
       CASE WHEN surrogate_key IN (SELECT sk FROM closing) THEN {now}
            WHEN surrogate_key IN (SELECT sk FROM reopen) THEN TIMESTAMP '9999-12-31 00:00:00'
            ELSE end_time END AS end_time,
       CASE WHEN surrogate_key IN (SELECT sk FROM closing) THEN 'False'
            WHEN surrogate_key IN (SELECT sk FROM reopen) THEN 'True'
            ELSE current_flag_status END AS current_flag_status
FROM {spec.scd_table}
UNION ALL
SELECT (SELECT COALESCE(MAX(surrogate_key), 0) FROM {spec.scd_table}) + ROW_NUMBER() OVER (ORDER BY {order}),
       {cols}, {now}, TIMESTAMP '9999-12-31 00:00:00', 'True'
FROM fresh
"""


REFRESH_SILVER_CUSTOMERS_SQL = _refresh_dimension_sql(CUSTOMERS)
REFRESH_SILVER_PRODUCTS_SQL = _refresh_dimension_sql(PRODUCTS)
REFRESH_SILVER_STORES_SQL = _refresh_dimension_sql(STORES)


def _current_key_sql(dimension_sql: str, id_col: str) -> str:
    return (f"SELECT {id_col}, MAX(surrogate_key) AS sk FROM ({dimension_sql}) d "
            f"WHERE current_flag_status = 'True' AND {id_col} IS NOT NULL GROUP BY {id_col}")


_RESOLVED_INSERTS_SQL = f"""
SELECT ch.transaction_id, ch.customer_id, ch.product_id, ch.store_id, ch.t_date, ch.quantity,
       ck.sk AS customer_surrogate_key, pk.sk AS product_surrogate_key, sk.sk AS store_surrogate_key
FROM ({CAPTURE_SALES_CHANGES_SQL}) ch
LEFT JOIN ({_current_key_sql(REFRESH_SILVER_CUSTOMERS_SQL, "customer_id")}) ck ON ch.customer_id = ck.customer_id
LEFT JOIN ({_current_key_sql(REFRESH_SILVER_PRODUCTS_SQL, "product_id")}) pk ON ch.product_id = pk.product_id
LEFT JOIN ({_current_key_sql(REFRESH_SILVER_STORES_SQL, "store_id")}) sk ON ch.store_id = sk.store_id
WHERE ch.action = 'INSERT'
"""

UNMATCHED_SALES_CHANGES_SQL = f"""
SELECT transaction_id, customer_id, product_id, store_id,
       concat_ws(',', CASE WHEN customer_surrogate_key IS NULL THEN 'customer' END,
                      CASE WHEN product_surrogate_key IS NULL THEN 'product' END,
                      CASE WHEN store_surrogate_key IS NULL THEN 'store' END) AS missing
FROM ({_RESOLVED_INSERTS_SQL}) r
WHERE customer_surrogate_key IS NULL OR product_surrogate_key IS NULL OR store_surrogate_key IS NULL
"""

REFRESH_SILVER_SALES_SQL = f"""
WITH ch AS ({CAPTURE_SALES_CHANGES_SQL}),
     ins AS (SELECT * FROM ({_RESOLVED_INSERTS_SQL}) r
             WHERE customer_surrogate_key IS NOT NULL AND product_surrogate_key IS NOT NULL
               AND store_surrogate_key IS NOT NULL),
     reopen AS (SELECT MAX(s.surrogate_key) AS k FROM sales_scd s
                WHERE s.current_flag_status = 'False'
                  AND EXISTS (SELECT 1 FROM ins WHERE ins.transaction_id IS NOT DISTINCT FROM s.transaction_id)
                GROUP BY s.transaction_id),
     closing AS (SELECT s.surrogate_key AS k FROM sales_scd s
                 WHERE s.current_flag_status = 'True'
                   AND EXISTS (SELECT 1 FROM ch WHERE ch.action = 'DELETE'
                               AND ch.transaction_id IS NOT DISTINCT FROM s.transaction_id)),
     fresh AS (SELECT * FROM ins WHERE NOT EXISTS (
                 SELECT 1 FROM sales_scd s WHERE s.transaction_id IS NOT DISTINCT FROM ins.transaction_id))
SELECT surrogate_key, transaction_id, product_surrogate_key, customer_surrogate_key, store_surrogate_key, t_date,
       quantity,
       CASE WHEN surrogate_key IN (SELECT k FROM reopen) THEN TIMESTAMP '2024-11-07 07:00:00' ELSE start_time END
         AS start_time,
       CASE WHEN surrogate_key IN (SELECT k FROM closing) THEN TIMESTAMP '2024-11-07 07:00:00'
            WHEN surrogate_key IN (SELECT k FROM reopen) THEN TIMESTAMP '9999-12-31 00:00:00'
            ELSE end_time END AS end_time,
       CASE WHEN surrogate_key IN (SELECT k FROM closing) THEN 'False'
            WHEN surrogate_key IN (SELECT k FROM reopen) THEN 'True'
            ELSE current_flag_status END AS current_flag_status
FROM sales_scd
UNION ALL
SELECT (SELECT COALESCE(MAX(surrogate_key), 0) FROM sales_scd)
         + ROW_NUMBER() OVER (ORDER BY transaction_id ASC NULLS FIRST),
       transaction_id, product_surrogate_key, customer_surrogate_key, store_surrogate_key, t_date, quantity,
       TIMESTAMP '2024-11-07 07:00:00', TIMESTAMP '9999-12-31 00:00:00', 'True'
FROM fresh
"""


def _merge_report_sql(table: str, after_sql: str, skipped_sql: str = "0") -> str:
    return f"""
SELECT '{table}' AS table_name,
       COUNT(*) FILTER (WHERE b.current_flag_status = 'True' AND a.current_flag_status = 'False') AS closed,
       COUNT(*) FILTER (WHERE b.current_flag_status = 'False' AND a.current_flag_status = 'True') AS reopened,
       COUNT(*) FILTER (WHERE b.surrogate_key IS NULL) AS added,
       CAST(({skipped_sql}) AS BIGINT) AS skipped,
       COUNT(*) FILTER (WHERE b.surrogate_key IS NOT NULL
                          AND NOT (b.current_flag_status = 'True' AND a.current_flag_status = 'False')
                          AND NOT (b.current_flag_status = 'False' AND a.current_flag_status = 'True')) AS unchanged
FROM ({after_sql}) a LEFT JOIN {table} b ON a.surrogate_key = b.surrogate_key"""


SILVER_MERGE_REPORT_SQL = "\nUNION ALL\n".join([
    _merge_report_sql("customer_scd", REFRESH_SILVER_CUSTOMERS_SQL),
    _merge_report_sql("product_scd", REFRESH_SILVER_PRODUCTS_SQL),
    _merge_report_sql("store_scd", REFRESH_SILVER_STORES_SQL),
    _merge_report_sql("sales_scd", REFRESH_SILVER_SALES_SQL, f"SELECT COUNT(*) FROM ({UNMATCHED_SALES_CHANGES_SQL}) u"),
])
