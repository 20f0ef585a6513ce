"""The order star: table schemas, dimension specs and the fixed vocabulary.

Every operator in the package is schema-generic and takes a spec; the
customer, product and date dimensions and the order fact defined here are
the first configured model.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

# Audit vocabulary: the change labels, the audited table names and the XML
# element that carries each table's business key in the audit payload.
TYPE2_LABEL = "Type 2 (Add Row)"
TYPE1_LABEL = "Type 1 (Overwrite)"
CUSTOMER_TABLE = "DimCustomer"
DATE_TABLE = "DimDate"
PRODUCT_TABLE = "DimProduct"
FACT_TABLE = "FactOrder"
CUSTOMER_TAG = "CustomerID"
DATE_TAG = "Date"
PRODUCT_TAG = "ProductID"
ORDER_TAG = "OrderNumber"
TABLE_TAGS = {
    CUSTOMER_TABLE: CUSTOMER_TAG,
    DATE_TABLE: DATE_TAG,
    PRODUCT_TABLE: PRODUCT_TAG,
    FACT_TABLE: ORDER_TAG,
}

# The surrogate key of every dimension's unknown member.
UNKNOWN_KEY = 0

# Storable ranges of the warehouse types: minute-precision order times run
# from 1900-01-01 to 2079-06-06 23:59 (a staged time above 23:59:29.998 would
# round past the end), and money is a signed 64-bit count of 1/10000 units.
TIME_MIN = "1900-01-01 00:00:00"
TIME_MAX_RAW = "2079-06-06 23:59:29.998"
TIME_MAX_STORED = "2079-06-06 23:59:00"
MONEY_MIN = Decimal("-922337203685477.5808")
MONEY_MAX = Decimal("922337203685477.5807")

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)

# Text widths of the change feed, in characters.
CHANGE_WIDTHS = {
    "customer_full_name": 64,
    "customer_address_line1": 32,
    "customer_city": 32,
    "customer_postal_code": 16,
    "customer_state_province": 32,
    "product_description": 64,
}

# Text widths of the warehouse columns, in characters.
CUSTOMER_WIDTHS = {
    "full_name": 64,
    "address_line1": 32,
    "city": 32,
    "postal_code": 16,
    "state_province": 32,
}
PRODUCT_WIDTHS = {"description": 64}


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CHANGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.LongType()),
    ("customer_full_name", T.StringType()),
    ("customer_address_line1", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_state_province", T.StringType()),
    ("order_number", T.LongType()),
    ("order_datetime_utc", T.TimestampNTZType()),
    ("order_amount", MONEY),
    ("product_id", T.LongType()),
    ("product_description", T.StringType()),
    ("product_price", MONEY),
]
CHANGE_COLUMNS = [n for n, _ in CHANGE_FIELDS]

ORDER_CHANGES = _schema(("batch_id", T.LongType()), *CHANGE_FIELDS)

# Change rows of batches that arrive in several appends.
CHANGE_APPENDS = _schema(
    ("row_id", T.LongType()),
    ("append_id", T.LongType()),
    ("batch_id", T.LongType()),
    ("closes_batch", T.BooleanType()),
    *CHANGE_FIELDS,
)

RAW_CHANGE_LINES = _schema(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    *[(n, T.StringType()) for n in CHANGE_COLUMNS],
    ("received_at", T.TimestampNTZType()),
)

STAGED_LINES = _schema(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    *CHANGE_FIELDS,
    ("received_at", T.TimestampNTZType()),
)

CHANGE_BATCHES = _schema(
    ("batch_id", T.LongType()),
    ("published_at", T.TimestampNTZType()),
    ("declared_rows", T.LongType()),
    ("producer", T.StringType()),
)

DIM_CUSTOMER = _schema(
    ("customer_key", T.LongType()),
    ("customer_id", T.LongType()),
    ("full_name", T.StringType()),
    ("address_line1", T.StringType()),
    ("city", T.StringType()),
    ("postal_code", T.StringType()),
    ("state_province", T.StringType()),
)

DIM_PRODUCT = _schema(
    ("product_key", T.LongType()),
    ("product_id", T.LongType()),
    ("description", T.StringType()),
    ("price", MONEY),
)

DIM_DATE = _schema(
    ("date_key", T.LongType()),
    ("date", T.DateType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
    ("year", T.IntegerType()),
)

FACT_ORDER = _schema(
    ("order_number", T.LongType()),
    ("customer_key", T.LongType()),
    ("date_key", T.LongType()),
    ("datetime_utc", T.TimestampNTZType()),
    ("product_key", T.LongType()),
    ("amount", MONEY),
    ("partition_info", T.BinaryType()),
)
FACT_COLUMNS = ["order_number", "customer_key", "date_key", "datetime_utc", "product_key", "amount"]

CHANGE_AUDIT = _schema(
    ("audit_seq", T.LongType()),
    ("audit_time", T.TimestampNTZType()),
    ("change_type", T.StringType()),
    ("table_name", T.StringType()),
    ("row_key", T.LongType()),
    ("row_data", T.StringType()),
)
AUDIT_COLUMNS = [f.name for f in CHANGE_AUDIT.fields]


@dataclass(frozen=True)
class DimensionSpec:
    """A hybrid Type 1 / Type 2 dimension fed from the change feed.

    ``version_key`` (business key plus Type 2 columns) identifies a row: an
    unseen version adds a row with a fresh surrogate key. ``type1`` columns
    are overwritten in place on the matching version. ``source`` maps each
    dimension column to its change-feed column. ``compare`` names the Type 1
    columns whose difference triggers an overwrite (all of them by default);
    an overwrite always writes every Type 1 column. ``ignore_case`` compares
    version-key and Type 1 text ignoring letter case and trailing blanks.
    """

    name: str
    table_label: str
    payload_tag: str
    key: str
    business_key: str
    version_key: tuple[str, ...]
    type1: tuple[str, ...]
    source: dict[str, str]
    schema: T.StructType
    compare: tuple[str, ...] | None = None
    ignore_case: bool = False
    text_columns: tuple[str, ...] = field(default=())

    @property
    def compare_columns(self) -> tuple[str, ...]:
        return self.compare if self.compare is not None else self.type1

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_options(self, **kw) -> "DimensionSpec":
        from dataclasses import replace

        return replace(self, **kw)


CUSTOMER = DimensionSpec(
    name="customer",
    table_label=CUSTOMER_TABLE,
    payload_tag=CUSTOMER_TAG,
    key="customer_key",
    business_key="customer_id",
    version_key=("customer_id", "address_line1", "postal_code"),
    type1=("full_name", "city", "state_province"),
    source={
        "customer_id": "customer_id",
        "full_name": "customer_full_name",
        "address_line1": "customer_address_line1",
        "city": "customer_city",
        "postal_code": "customer_postal_code",
        "state_province": "customer_state_province",
    },
    schema=DIM_CUSTOMER,
    text_columns=("address_line1", "postal_code", "full_name", "city", "state_province"),
)

PRODUCT = DimensionSpec(
    name="product",
    table_label=PRODUCT_TABLE,
    payload_tag=PRODUCT_TAG,
    key="product_key",
    business_key="product_id",
    version_key=("product_id", "price"),
    type1=("description",),
    source={
        "product_id": "product_id",
        "description": "product_description",
        "price": "product_price",
    },
    schema=DIM_PRODUCT,
    text_columns=("description",),
)

# Legacy customer change test: only name and city are compared, although an
# overwrite still writes name, city and state.
CUSTOMER_LEGACY = CUSTOMER.with_options(compare=("full_name", "city"))
# Customer merge for feeds whose spelling varies in case and trailing blanks.
CUSTOMER_CI = CUSTOMER.with_options(ignore_case=True)
