"""Specifications of the five retail tables that flow through the warehouse.

Each spec names the staging, bronze and silver tables of one entity, the
columns its CSV export carries (in file order), the columns whose change
starts a new slowly-changing-dimension version, and the id and name columns
used by reports.  Operators take a spec instead of hard-coding a table, so a
new entity only needs a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    entity: str
    stage_table: str
    bronze_table: str
    scd_table: str | None
    file_prefix: str
    columns: tuple[tuple[str, str], ...]
    match_cols: tuple[str, ...]
    id_col: str
    name_col: str | None = None

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def stage_schema(self) -> T.StructType:
        return T.StructType.fromDDL(
            ", ".join(f"{c} {t}" for c, t in self.columns) + ", loaded_at timestamp_ntz"
        )

    @property
    def scd_columns(self) -> list[str]:
        return ["surrogate_key", *self.names, "start_time", "end_time", "current_flag_status"]


CUSTOMERS = TableSpec(
    entity="customers",
    stage_table="customer_stage",
    bronze_table="customer_bronze",
    scd_table="customer_scd",
    file_prefix="customers",
    columns=(("customer_id", "string"), ("customer_name", "string"), ("date_of_birth", "date")),
    match_cols=("customer_id", "date_of_birth"),
    id_col="customer_id",
    name_col="customer_name",
)

PRODUCTS = TableSpec(
    entity="products",
    stage_table="product_stage",
    bronze_table="product_bronze",
    scd_table="product_scd",
    file_prefix="products",
    columns=(("product_id", "string"), ("product_name", "string"), ("price", "decimal(4,2)")),
    match_cols=("product_id", "price"),
    id_col="product_id",
    name_col="product_name",
)

STORES = TableSpec(
    entity="stores",
    stage_table="store_stage",
    bronze_table="store_bronze",
    scd_table="store_scd",
    file_prefix="stores",
    columns=(("store_id", "string"), ("store_name", "string")),
    match_cols=("store_id",),
    id_col="store_id",
    name_col="store_name",
)

SALES = TableSpec(
    entity="sales",
    stage_table="sales_stage",
    bronze_table="sales_bronze",
    scd_table="sales_scd",
    file_prefix="sales",
    columns=(
        ("transaction_id", "bigint"),
        ("product_id", "string"),
        ("customer_id", "string"),
        ("store_id", "string"),
        ("t_date", "date"),
        ("quantity", "decimal(2,0)"),
    ),
    match_cols=("transaction_id",),
    id_col="transaction_id",
)

# The 46 calendar columns of the dimdates export, in file order, lower-cased,
# with the staging types the warehouse declares for them.
CALENDAR_COLUMNS = (
    ("id", "decimal(6,0)"),
    ("date", "date"),
    ("datelongdescription", "string"),
    ("dateshortdescription", "string"),
    ("daylongname", "string"),
    ("dayshortname", "string"),
    ("monthlongname", "string"),
    ("monthshortname", "string"),
    ("calendarday", "decimal(3,0)"),
    ("calendarweek", "decimal(2,0)"),
    ("calendarweekstartdateid", "string"),
    ("calendarweekenddateid", "string"),
    ("calendardayinweek", "decimal(1,0)"),
    ("calendarmonth", "decimal(2,0)"),
    ("calendarmonthstartdateid", "decimal(6,0)"),
    ("calendarmonthenddateid", "decimal(6,0)"),
    ("calendarnumberofdaysinmonth", "decimal(2,0)"),
    ("calendardayinmonth", "decimal(2,0)"),
    ("calendarquarter", "decimal(1,0)"),
    ("calendarquarterstartdateid", "decimal(6,0)"),
    ("calendarquarterenddateid", "decimal(6,0)"),
    ("calendarnumberofdaysinquarter", "decimal(2,0)"),
    ("calendardayinquarter", "decimal(2,0)"),
    ("calendaryear", "decimal(4,0)"),
    ("calendaryearstartdateid", "decimal(6,0)"),
    ("calendaryearenddateid", "decimal(6,0)"),
    ("calendarnumberofdaysinyear", "decimal(3,0)"),
    ("fiscalday", "decimal(1,0)"),
    ("fiscalweek", "decimal(1,0)"),
    ("fiscalweekstartdateid", "decimal(1,0)"),
    ("fiscalweekenddateid", "decimal(1,0)"),
    ("fiscaldayinweek", "decimal(1,0)"),
    ("fiscalmonth", "decimal(2,0)"),
    ("fiscalmonthstartdateid", "decimal(6,0)"),
    ("fiscalmonthenddateid", "decimal(6,0)"),
    ("fiscalnumberofdaysinmonth", "decimal(2,0)"),
    ("fiscaldayinmonth", "decimal(2,0)"),
    ("fiscalquarter", "decimal(1,0)"),
    ("fiscalquarterstartdateid", "decimal(6,0)"),
    ("fiscalquarterenddateid", "decimal(6,0)"),
    ("fiscalnumberofdaysinquarter", "decimal(2,0)"),
    ("fiscaldayinquarter", "decimal(2,0)"),
    ("fiscalyear", "decimal(4,0)"),
    ("fiscalyearstartdateid", "decimal(6,0)"),
    ("fiscalyearenddateid", "decimal(6,0)"),
    ("fiscalnumberofdaysinyear", "decimal(3,0)"),
)

CALENDAR = TableSpec(
    entity="calendar",
    stage_table="calendar_stage",
    bronze_table="calendar_bronze",
    scd_table=None,
    file_prefix="dimdates",
    columns=CALENDAR_COLUMNS,
    match_cols=tuple(c for c, _ in CALENDAR_COLUMNS),
    id_col="id",
)

# Dimensions merge before the fact, which looks their surrogate keys up.
DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)
STAGED = (CUSTOMERS, PRODUCTS, SALES, STORES, CALENDAR)
BY_PREFIX = {spec.file_prefix: spec for spec in STAGED}
BY_STAGE = {spec.stage_table: spec for spec in STAGED}

SALES_SCD_COLUMNS = [
    "surrogate_key",
    "transaction_id",
    "product_surrogate_key",
    "customer_surrogate_key",
    "store_surrogate_key",
    "t_date",
    "quantity",
    "start_time",
    "end_time",
    "current_flag_status",
]

# Dimension lookups of the fact: natural id column, dimension spec, key column.
SALES_LOOKUPS = (
    ("customer_id", CUSTOMERS, "customer_surrogate_key"),
    ("product_id", PRODUCTS, "product_surrogate_key"),
    ("store_id", STORES, "store_surrogate_key"),
)
