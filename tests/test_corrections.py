"""Correcting silver from bronze, and reading version periods from staging, on small tables made up for the tests."""

import datetime as dt

from sparkelt.plans.corrections import correct_sales
from sparkelt.plans.history import version_periods

LOADED = dt.datetime(2024, 11, 7, 7)
OPENED, END = dt.datetime(2024, 11, 1), dt.datetime(9999, 12, 31)


def dimension(spark, id_col, rows):
    return spark.createDataFrame(rows, f"surrogate_key bigint, {id_col} string, current_flag_status string")


def test_sales_take_new_values_and_move_only_to_another_id(spark):
    dims = {
        "customers": dimension(spark, "customer_id", [(1, "c1", "True"), (2, "c2", "True")]),
        "products": dimension(spark, "product_id", [(1, "p1", "False"), (2, "p1", "True"), (3, "p2", "False")]),
        "stores": dimension(spark, "store_id", [(1, "s1", "True"), (2, "s2", "True"), (3, "s2", "True")]),
    }
    scd = spark.createDataFrame([
        (1, 10, 1, 1, 1, dt.date(2024, 11, 1), 5, OPENED, END, "True"),
        (2, 20, 1, 1, 1, dt.date(2024, 11, 1), 5, OPENED, END, "True"),
        (3, 10, 1, 1, 1, dt.date(2024, 11, 1), 5, OPENED, OPENED, "False"),
        (4, None, 9, 1, 1, dt.date(2024, 11, 1), 5, OPENED, END, "True"),
    ], "surrogate_key bigint, transaction_id bigint, product_surrogate_key bigint, customer_surrogate_key bigint, "
       "store_surrogate_key bigint, t_date date, quantity int, start_time timestamp_ntz, end_time timestamp_ntz, "
       "current_flag_status string")
    bronze = spark.createDataFrame([
        (10, "p1", "c2", "s2", dt.date(2024, 11, 2), None, LOADED),
        (10, "p1", "c1", "s1", dt.date(2024, 11, 3), 1, LOADED - dt.timedelta(hours=1)),
        (20, "p2", None, "s9", None, 6, LOADED),
        (None, "p1", "c1", "s1", None, None, LOADED),
    ], "transaction_id bigint, product_id string, customer_id string, store_id string, t_date date, quantity int, "
       "loaded_at timestamp_ntz")
    once = correct_sales(scd, bronze, dims)
    rows = {r["surrogate_key"]: tuple(r)[2:7] for r in once.collect()}
    assert rows == {
        # The closed version of p1 stays; the customer and store move, the latter to the larger of two keys.
        1: (1, 2, 3, dt.date(2024, 11, 2), 5),
        # p2 and s9 have no current row, and NULL corrects nothing.
        2: (1, 1, 1, dt.date(2024, 11, 1), 6),
        3: (1, 1, 1, dt.date(2024, 11, 1), 5),
        # A reference to no row is mended.
        4: (2, 1, 1, dt.date(2024, 11, 1), 5),
    }
    assert sorted(correct_sales(once, bronze, dims).collect()) == sorted(once.collect())


def test_a_version_that_returns_has_one_period_per_stay(spark):
    def load(day, *names):
        return [(name, dt.datetime(2024, 11, day, hour)) for name in names for hour in (7, 8)]

    # No load on day 3.
    stage = spark.createDataFrame(load(1, "a", "b", None) + load(2, "a", None) + load(4, "a", "b") + load(5, "b", None),
                                  "name string, loaded_at timestamp_ntz")
    periods = {(r["name"], r["valid_from"].day, r["valid_to"].day if r["valid_to"].year < 9999 else None)
               for r in version_periods(stage, ["name"]).collect()}
    assert periods == {("a", 1, 5), ("b", 1, 2), ("b", 4, None), (None, 1, 4), (None, 5, None)}
    assert version_periods(stage.limit(0), ["name"]).count() == 0
