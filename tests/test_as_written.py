"""The literal bronze procedure reproduces its self-comparison and rerun quirks."""

import datetime as dt

from sparkelt.operators.snapshot import purge_stale
from sparkelt.plans.as_written import literal_bronze_insert, literal_sales_delete

SALE = "transaction_id bigint, product_id string, customer_id string, store_id string, t_date date, " \
       "quantity decimal(2,0), loaded_at timestamp_ntz"
CUSTOMER = "customer_id string, customer_name string, date_of_birth date, loaded_at timestamp_ntz"
SALES_COLS = ["transaction_id", "product_id", "customer_id", "store_id", "t_date", "quantity"]


def test_unchanged_sale_leaves_bronze_on_alternate_loads(spark):
    from decimal import Decimal

    def sale(day):
        return (1, "P1", "C1", "S1", dt.date(2024, 1, 1), Decimal(2), dt.datetime(2024, 1, day, 7))

    customers = spark.createDataFrame([("C1", "Ann", None, dt.datetime(2024, 1, 3, 7))], CUSTOMER)
    bronze = spark.createDataFrame([], SALE)
    present = []
    for day in (1, 2, 3):
        stage = spark.createDataFrame([sale(d) for d in range(1, day + 1)], SALE)
        bronze = literal_bronze_insert(stage, bronze, SALES_COLS, self_compare_time=True)
        bronze = spark.createDataFrame(literal_sales_delete(bronze, stage, customers).collect(), SALE)
        present.append(bronze.count())
    assert present == [1, 0, 1]


def _rerun_twice(spark, birth_date):
    stage = spark.createDataFrame([("C1", "Ann", birth_date, dt.datetime(2024, 1, 2, 7, 0)),
                                   ("C1", "Ann", birth_date, dt.datetime(2024, 1, 2, 7, 30))], CUSTOMER)
    bronze = spark.createDataFrame([], CUSTOMER)
    cols = ["customer_id", "customer_name", "date_of_birth"]
    for _ in range(2):
        bronze = purge_stale(literal_bronze_insert(stage, bronze, cols, self_compare_time=False), stage)
        bronze = spark.createDataFrame(bronze.collect(), CUSTOMER)
    return sorted(r.loaded_at.minute for r in bronze.collect())


def test_rerun_after_two_loads_in_one_day_inserts_the_earlier_copy(spark):
    assert _rerun_twice(spark, dt.date(1990, 1, 1)) == [0, 30]


def test_null_never_matches_so_each_rerun_inserts_again(spark):
    assert _rerun_twice(spark, None) == [30, 30]


def _silver_inputs(spark, small_dir):
    from sparkelt.plans.common import Job
    from sparkelt.tables import DIMENSIONS, SALES

    job = Job(spark, small_dir, dt.datetime(2024, 1, 3, 13))
    empty = {spec.entity: spark.createDataFrame([], job.table(spec.scd_table).schema)
             for spec in (*DIMENSIONS, SALES)}
    return job, empty


def _bronze(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


PRODUCT = "product_id string, product_name string, price decimal(4,2), loaded_at timestamp_ntz"
STORE = "store_id string, store_name string, loaded_at timestamp_ntz"


def test_literal_silver_quirks(spark, small_dir):
    from decimal import Decimal

    from sparkelt.plans.as_written import refresh_silver_literally

    job, silver = _silver_inputs(spark, small_dir)
    d1, d2 = dt.datetime(2024, 1, 1, 7), dt.datetime(2024, 1, 2, 7)
    opened = dt.datetime(2023, 12, 1)
    silver["products"] = spark.createDataFrame(
        [(1, "P1", "Pen", Decimal("1.00"), opened, dt.datetime(9999, 12, 31), "True")], silver["products"].schema)
    silver["customers"] = spark.createDataFrame(
        [(1, "C1", "Ann", dt.date(1990, 1, 1), opened, dt.datetime(9999, 12, 31), "True")],
        silver["customers"].schema)
    silver["stores"] = spark.createDataFrame(
        [(1, "S1", "Main", opened, dt.datetime(9999, 12, 31), "True")], silver["stores"].schema)
    before = {
        "customers": _bronze(spark, CUSTOMER, [("C1", "Ann", dt.date(1990, 1, 1), d1)]),
        "products": _bronze(spark, PRODUCT, [("P1", "Pen", Decimal("1.00"), d1)]),
        "stores": _bronze(spark, STORE, [("S1", "Main", d1)]),
        "sales": spark.createDataFrame([], SALE),
    }
    after = {
        "customers": _bronze(spark, CUSTOMER, [("C1", "Ann", dt.date(1990, 1, 1), d1)]),
        "products": _bronze(spark, PRODUCT, [("P1", "Pen", Decimal("2.00"), d2)]),
        "stores": _bronze(spark, STORE, [("S1", "Main", d1)]),
        "sales": spark.createDataFrame([(7, "P1", "C1", "S1", dt.date(2024, 1, 2), Decimal(1), d2)], SALE),
    }
    out = refresh_silver_literally(job, before, after, silver)
    products = out["products"].collect()
    # The price is compared with itself, so the new price closes the old row and never arrives.
    assert [(r.price, r.current_flag_status) for r in products] == [(Decimal("1.00"), "False")]
    facts = out["sales"].collect()
    # The new sale's product has no current row, so the literal join drops it.
    assert facts == []


def test_literal_silver_stops_at_a_double_update(spark, small_dir):
    from sparkelt.plans.as_written import refresh_silver_literally

    job, silver = _silver_inputs(spark, small_dir)
    opened, closed = dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 2, 7)
    silver["customers"] = spark.createDataFrame(
        [(1, "C1", "Ann", dt.date(1990, 1, 1), opened, closed, "False")], silver["customers"].schema)
    reload = lambda t: _bronze(spark, CUSTOMER, [("C1", "Ann", dt.date(1990, 1, 1), t)])  # made-up reloads
    before = {"customers": reload(dt.datetime(2024, 1, 2, 7)), "products": _bronze(spark, PRODUCT, []),
              "stores": _bronze(spark, STORE, []), "sales": spark.createDataFrame([], SALE)}
    after = dict(before, customers=reload(dt.datetime(2024, 1, 3, 7)))
    out = refresh_silver_literally(job, before, after, silver)
    # A delete and an insert both update the closed row: the merge fails and nothing changes.
    assert out["customers"] is silver["customers"]
