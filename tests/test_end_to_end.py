"""The daily run end to end against result SQL over the staging it loaded."""


from sparkelt.plans import daily, ingest, silver
from sparkelt.plans.ingest import describe_columns
from sparkelt.tables import DIMENSIONS, SALES, STAGED

from compare import assert_same


def test_daily_run_equals_sales_merge_sql_over_its_new_staging(spark, small_dir, tmp_path):
    folder = str(tmp_path / "after_staging")
    for spec in STAGED:
        staged = getattr(ingest, f"refresh_staging_{spec.entity}")(spark, small_dir)
        staged.write.parquet(f"{folder}/{spec.stage_table}.parquet")
    for spec in (*DIMENSIONS, SALES):
        spark.read.parquet(f"{small_dir}/{spec.scd_table}.parquet").write.parquet(
            f"{folder}/{spec.scd_table}.parquet")
    assert_same(daily.daily_run(spark, small_dir), folder, silver.REFRESH_SILVER_SALES_SQL)


def test_column_list_rendering(spark):
    # Made-up inferred columns, one name holding a quote.
    inferred = spark.createDataFrame(
        [("t", 2, 'SAY "HI"', "TEXT", True), ("t", 1, "PRICE", "NUMBER(5, 2)", False),
         ("u", 1, "D", "DATE", False)],
        "table_name string, position int, column_name string, type string, nullable boolean")
    got = {r.table_name: r.columns_ddl for r in describe_columns(inferred).collect()}
    assert got == {"t": '"PRICE" NUMBER(5, 2),\n"SAY ""HI""" TEXT', "u": '"D" DATE'}
