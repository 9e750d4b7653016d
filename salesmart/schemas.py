"""One registry for every column name, type, key, limit and reference.

The loads, the quality checks and ``create_tables`` all read their table
layouts from here, so a column is declared exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 17 data columns of a sales line, in the feed's canonical order.
DATA_COLUMNS = [
    "invoice_id", "branch", "city", "customer_type", "gender", "product_line",
    "unit_price", "quantity", "tax_5_percent", "total", "date", "time",
    "payment", "cost_of_goods_sold", "gross_margin_percentage", "gross_income",
    "rating",
]

# Raw CSV header name -> warehouse column name (exact, case-sensitive).
HEADER_MAP = {
    "Invoice ID": "invoice_id",
    "Branch": "branch",
    "City": "city",
    "Customer type": "customer_type",
    "Gender": "gender",
    "Product line": "product_line",
    "Unit price": "unit_price",
    "Quantity": "quantity",
    "Tax 5%": "tax_5_percent",
    "Total": "total",
    "Date": "date",
    "Time": "time",
    "Payment": "payment",
    "cogs": "cost_of_goods_sold",
    "gross margin percentage": "gross_margin_percentage",
    "gross income": "gross_income",
    "Rating": "rating",
}

# Header names in the order the CSV sink writes them.
RAW_HEADERS = list(HEADER_MAP)

# Cell texts that the feed's CSV convention reads as a missing value
# (case-sensitive, compared with the whole cell).
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]

# The mis-decoded UTF-8 byte-order mark and the real one.
MISDECODED_BOM = "\u00ef\u00bb\u00bf"  # shows as the three characters i-diaeresis, >>, inverted ?
REAL_BOM = "\ufeff"

LABEL_COLUMNS = ["branch", "city", "customer_type", "gender", "product_line", "payment"]

# The eight numeric measures; quantity is the integral one.
MEASURE_COLUMNS = [
    "unit_price", "quantity", "tax_5_percent", "total", "cost_of_goods_sold",
    "gross_margin_percentage", "gross_income", "rating",
]
DECIMAL_MEASURES = [c for c in MEASURE_COLUMNS if c != "quantity"]

# Features of the exploratory models, in model order.
FEATURE_COLUMNS = [
    "unit_price", "quantity", "tax_5_percent", "total", "cost_of_goods_sold",
    "gross_income", "rating",
]

# Stored precision and scale of each decimal measure.
STORED_DECIMALS = {
    "unit_price": (10, 2),
    "tax_5_percent": (10, 2),
    "total": (10, 2),
    "cost_of_goods_sold": (10, 2),
    "gross_margin_percentage": (5, 2),
    "gross_income": (10, 2),
    "rating": (3, 1),
}

# Maximum stored length, in characters, of each text column of a sales line.
LENGTH_LIMITS = {
    "invoice_id": 20,
    "branch": 10,
    "city": 50,
    "customer_type": 10,
    "gender": 10,
    "product_line": 50,
    "payment": 20,
}

# Exact working type of cleaned measures before they are rounded for storage.
WORK_DECIMAL = T.DecimalType(18, 4)


def _dec(name: str, nullable: bool = False) -> T.StructField:
    p, s = STORED_DECIMALS[name]
    return T.StructField(name, T.DecimalType(p, s), nullable)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


STR, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
TS = T.TimestampNTZType()

MEASURE_FIELDS = [
    _dec("unit_price"), _f("quantity", INT, False), _dec("tax_5_percent"), _dec("total"),
]
TAIL_MEASURE_FIELDS = [
    _dec("cost_of_goods_sold"), _dec("gross_margin_percentage"), _dec("gross_income"), _dec("rating"),
]

RAW_ROW_SCHEMA = T.StructType(
    [_f("feed_file", STR, False), _f("line_no", INT, False)] + [_f(c, STR) for c in DATA_COLUMNS]
)


@dataclass(frozen=True)
class TableSpec:
    """Layout of one stored table.

    ``key`` is the surrogate or primary key, ``natural_key`` the business key
    that must be unique, and ``references`` maps a column to the table whose
    key it points at. A table that is kept ``by_load`` has a folder for each
    ingest run whose sales it holds, so that a transfer can leave out old ones.
    """

    name: str
    layer: str
    schema: T.StructType
    key: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    row_key: str = "invoice_id"
    by_load: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _lookup(name: str, layer: str, id_col: str, *label_cols: str) -> TableSpec:
    fields = [_f(id_col, LONG, False)] + [_f(c, STR, False) for c in label_cols]
    return TableSpec(name, layer, T.StructType(fields), (id_col,), tuple(label_cols), row_key=id_col)


SALES_SCHEMA = T.StructType(
    [
        _f("sale_id", LONG, False), _f("invoice_id", STR, False),
        _f("branch_id", LONG), _f("city_id", LONG), _f("customer_id", LONG), _f("product_line_id", LONG),
    ]
    + MEASURE_FIELDS
    + [_f("date", T.DateType(), False), _f("time", STR, False), _f("payment_id", LONG)]
    + TAIL_MEASURE_FIELDS
    + [_f("is_transferred", T.BooleanType())]
)

FACT_SCHEMA = T.StructType(
    [
        _f("sale_id", LONG, False), _f("invoice_id", STR, False),
        _f("branch_id", LONG), _f("city_id", LONG), _f("customer_id", LONG), _f("product_line_id", LONG),
    ]
    + MEASURE_FIELDS
    + [_f("date_id", LONG), _f("time_id", LONG), _f("payment_id", LONG)]
    + TAIL_MEASURE_FIELDS
)

LOAD_EVENT_SCHEMA = T.StructType([
    _f("event_id", LONG, False), _f("load_id", LONG, False), _f("kind", STR, False),
    _f("event_time", TS, False), _f("dag_id", STR, False), _f("task_id", STR, False),
    _f("status", STR, False), _f("message", STR), _f("row_count", INT),
])

LOAD_HISTORY_SCHEMA = T.StructType([
    _f("load_id", LONG, False), _f("dag_id", STR), _f("task_id", STR), _f("start_time", TS),
    _f("end_time", TS), _f("status", STR), _f("row_count", INT), _f("error_message", STR),
])

LOAD_STATUS_SCHEMA = T.StructType([
    _f("load_status_id", LONG, False), _f("load_id", LONG), _f("status_time", TS),
    _f("status", STR), _f("message", STR),
])

# Ledger of landed files whose rows were accepted into the normalized store.
PROCESSED_FILES_SCHEMA = T.StructType([
    _f("file_name", STR, False), _f("size_bytes", LONG), _f("landed_at", TS),
    _f("load_id", LONG), _f("rows_clean", LONG), _f("rows_new", LONG),
])

# Ledger of invoices marked transferred; it stands in for an UPDATE of Sales.
TRANSFERRED_SCHEMA = T.StructType([_f("invoice_id", STR, False), _f("load_id", LONG)])

# Cells of rejected files that broke a rule, as they landed. A file that lands
# again has another landing time.
QUARANTINE_SCHEMA = T.StructType([
    _f("feed_file", STR, False), _f("landed_at", TS), _f("line_no", INT, False), _f("column_name", STR, False),
    _f("rule", STR, False), _f("value", STR), _f("load_id", LONG),
])

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        _lookup("Branch", "nds", "branch_id", "branch_name"),
        _lookup("City", "nds", "city_id", "city_name"),
        _lookup("Customer", "nds", "customer_id", "customer_type", "gender"),
        _lookup("ProductLine", "nds", "product_line_id", "product_line_name"),
        _lookup("Payment", "nds", "payment_id", "payment_type"),
        TableSpec(
            "Sales", "nds", SALES_SCHEMA, ("sale_id",), ("invoice_id",),
            {"branch_id": "Branch", "city_id": "City", "customer_id": "Customer",
             "product_line_id": "ProductLine", "payment_id": "Payment"},
            by_load=True,
        ),
        TableSpec("processed_files", "nds", PROCESSED_FILES_SCHEMA, ("file_name", "size_bytes", "landed_at"),
                  row_key="file_name"),
        TableSpec("transferred", "nds", TRANSFERRED_SCHEMA, ("invoice_id",), by_load=True),
        # Ingest runs whose sales are all transferred.
        TableSpec("closed_loads", "nds", T.StructType([_f("load", LONG, False)]), ("load",), row_key="load"),
        TableSpec("quarantine", "nds", QUARANTINE_SCHEMA,
                  ("feed_file", "landed_at", "line_no", "column_name", "rule"),
                  row_key="feed_file"),
        _lookup("dim_branch", "dds", "branch_id", "branch_name"),
        _lookup("dim_city", "dds", "city_id", "city_name"),
        _lookup("dim_customer", "dds", "customer_id", "customer_type", "gender"),
        _lookup("dim_product_line", "dds", "product_line_id", "product_line_name"),
        _lookup("dim_payment", "dds", "payment_id", "payment_type"),
        TableSpec(
            "dim_date", "dds",
            T.StructType([
                _f("date_id", LONG, False), _f("date", T.DateType(), False), _f("year", INT, False),
                _f("quarter", INT, False), _f("month", INT, False), _f("day", INT, False),
                _f("day_of_week", STR, False),
            ]),
            ("date_id",), ("date",), row_key="date_id",
        ),
        TableSpec(
            "dim_time", "dds",
            T.StructType([
                _f("time_id", LONG, False), _f("time", STR, False), _f("hour", INT, False),
                _f("minute", INT, False), _f("second", INT, False),
            ]),
            ("time_id",), ("time",), row_key="time_id",
        ),
        TableSpec(
            "fact_sales", "dds", FACT_SCHEMA, ("sale_id",), ("invoice_id",),
            {"branch_id": "dim_branch", "city_id": "dim_city", "customer_id": "dim_customer",
             "product_line_id": "dim_product_line", "payment_id": "dim_payment",
             "date_id": "dim_date", "time_id": "dim_time"},
        ),
        TableSpec("load_events", "audit", LOAD_EVENT_SCHEMA, ("event_id",), row_key="event_id"),
    ]
}

# The five entities every sales line names, with the columns that carry them:
# (entity, NDS lookup, DDS dimension, id column, sales-line columns, stored label columns).
ENTITIES = [
    ("branch", "Branch", "dim_branch", "branch_id", ("branch",), ("branch_name",)),
    ("city", "City", "dim_city", "city_id", ("city",), ("city_name",)),
    ("customer", "Customer", "dim_customer", "customer_id", ("customer_type", "gender"),
     ("customer_type", "gender")),
    ("product_line", "ProductLine", "dim_product_line", "product_line_id", ("product_line",),
     ("product_line_name",)),
    ("payment", "Payment", "dim_payment", "payment_id", ("payment",), ("payment_type",)),
]

# Columns of the star joined back to its dimensions.
STAR_COLUMNS = [
    "invoice_id", "branch_name", "city_name", "customer_type", "gender", "product_line_name",
    "payment_type", "date", "time", "unit_price", "quantity", "tax_5_percent", "total",
    "cost_of_goods_sold", "gross_margin_percentage", "gross_income", "rating",
]
