"""Declarations of the six captured entities.

An entity is data, not code: the schema of its change images, its source and
pipeline keys, the columns the pipeline keeps, its validation rules in order
and its derived columns. One generic pipeline (`quayside.operators.changelog`)
runs every entity, so a new entity needs only a new declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

Getter = Callable[[str], Column]

# Order statuses the shop accepts; anything else (other spellings, case,
# blanks) is rejected.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]

# Payment types the shop accepts.
PAYMENT_TYPES = ["credit_card", "debit_card", "voucher", "boleto"]

# Brazilian state codes per region; every other code, including lower-case or
# padded ones, falls into North.
REGION_STATES = [
    ("Southeast", ["SP", "RJ", "MG"]),
    ("South", ["RS", "SC", "PR"]),
    ("Northeast", ["BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"]),
    ("Central-West", ["GO", "MT", "MS", "DF"]),
]
DEFAULT_REGION = "North"

# Category groups: keywords searched in the lower-cased category name, in
# order; the first group with a matching keyword wins.
CATEGORY_KEYWORDS = [
    ("Electronics", ["informatica", "eletronic"]),
    ("Fashion", ["fashion", "moda"]),
    ("Home", ["casa", "home"]),
    ("Sports", ["esporte", "sport"]),
]
DEFAULT_CATEGORY_GROUP = "Other"

# Value bands (upper bounds are exclusive of the next band: "above").
ITEM_PRICE_BANDS = [(500, "Premium"), (100, "Standard")]
ITEM_PRICE_DEFAULT = "Budget"
PAYMENT_BANDS = [(1000, "High Value Payment"), (100, "Medium Value Payment")]
PAYMENT_DEFAULT = "Low Value Payment"
HIGH_VALUE_ABOVE = 1000
MAX_ITEM_AMOUNT = 10000
MAX_PAYMENT_VALUE = 50000

ERROR_TYPE = "VALIDATION_ERROR"
FALLBACK_MESSAGE = "Unknown validation error"

ENVELOPE = [
    StructField("seq", LongType()),
    StructField("op", StringType()),
    StructField("change_ts", TimestampNTZType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("tx_id", LongType()),
]


def text_ok(col: Column, max_chars: int) -> Column:
    """Non-null text of at most `max_chars` characters; empty text passes."""
    return col.isNotNull() & (F.char_length(col) <= max_chars)


def in_range(col: Column, low: float, high: float) -> Column:
    """Non-null and within [low, high]; NaN fails because it sorts above all."""
    return col.isNotNull() & (col >= low) & (col <= high)


def banded(col: Column, bands, default: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = (F.when(col > bound, label) if expr is None
                else expr.when(col > bound, label))
    return expr.otherwise(default)


@dataclass(frozen=True)
class Rule:
    """One validation rule. `check` may return NULL only for membership
    rules on a NULL value; such a rule is skipped when looking for the first
    false rule, and an image with no false rule but a NULL one is unrouted."""
    check: Callable[[Getter], Column]
    message: str


@dataclass(frozen=True)
class Entity:
    name: str
    feed: str
    image: StructType
    source_key: str
    pipeline_key: tuple[str, ...]
    captured: tuple[str, ...]
    rules: tuple[Rule, ...]
    derive: Callable[[Getter], list[tuple[str, Column]]]
    record_key: str
    text_limits: dict[str, int] = field(default_factory=dict)
    # Optional prefix of the pipeline key to distribute the clean table by,
    # so it is co-partitioned with tables it joins on that prefix. Only for
    # keys whose remaining parts take a bounded number of values.
    partition_key: tuple[str, ...] = ()
    # Whether single keys have very many rows in the tables that refer to this
    # one. The clean table then gives up its partitioning, so that joins shuffle
    # both sides and adaptive execution can split such a key.
    hot_references: bool = False

    @property
    def envelope_schema(self) -> StructType:
        return StructType(ENVELOPE + [StructField("before", self.image),
                                      StructField("after", self.image)])

    @property
    def derived_names(self) -> list[str]:
        return [name for name, _ in self.derive(F.col)]

    @property
    def clean_columns(self) -> list[str]:
        return (list(self.captured) + self.derived_names
                + ["is_deleted", "created_at", "updated_at"])


def _image(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields]
                      + [StructField("is_deleted", BooleanType())])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()


def _orders_derive(c: Getter):
    purchase = c("order_purchase_timestamp")
    return [
        ("order_year", F.year(purchase)),
        ("order_month", F.month(purchase)),
        ("order_day", F.dayofmonth(purchase)),
        # Whole days from the estimate to the delivery, truncated toward zero.
        ("delivery_delay_days",
         F.timestamp_diff("DAY", c("order_estimated_delivery_date"),
                          c("order_delivered_customer_date")).cast("int")),
        ("is_delivered", c("order_status") == F.lit("delivered")),
    ]


def _items_derive(c: Getter):
    return [
        ("total_item_value", c("price") + c("freight_value")),
        ("price_category", banded(c("price"), ITEM_PRICE_BANDS, ITEM_PRICE_DEFAULT)),
    ]


def category_group(name: Column) -> Column:
    lowered = F.lower(name)
    expr = None
    for group, words in CATEGORY_KEYWORDS:
        cond = None
        for word in words:
            hit = lowered.contains(word)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise(DEFAULT_CATEGORY_GROUP)


def state_region(state: Column) -> Column:
    expr = None
    for region, states in REGION_STATES:
        cond = state.isin(states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(DEFAULT_REGION)


def review_category(score: Column) -> Column:
    return (F.when(score >= 4, "Excellent").when(score == 3, "Good")
            .when(score == 2, "Fair").otherwise("Poor"))


ORDERS = Entity(
    name="orders",
    feed="order_feed",
    image=_image(("order_id", S), ("customer_id", S), ("order_status", S),
                 ("order_purchase_timestamp", T), ("order_approved_at", T),
                 ("order_delivered_carrier_date", T),
                 ("order_delivered_customer_date", T),
                 ("order_estimated_delivery_date", T)),
    source_key="order_id",
    pipeline_key=("order_id",),
    captured=("order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "order_delivered_customer_date", "order_estimated_delivery_date"),
    rules=(
        Rule(lambda c: text_ok(c("order_id"), 50), "Invalid order ID"),
        Rule(lambda c: text_ok(c("customer_id"), 50), "Invalid customer ID"),
        Rule(lambda c: c("order_status").isin(ORDER_STATUSES), "Invalid order status"),
        Rule(lambda c: c("order_purchase_timestamp").isNotNull(), "Missing timestamp"),
    ),
    derive=_orders_derive,
    record_key="order_id",
    text_limits={"order_id": 50, "customer_id": 50, "order_status": 20},
)

ORDER_ITEMS = Entity(
    name="order_items",
    feed="order_item_feed",
    image=_image(("id", L), ("order_id", S), ("order_item_id", I), ("product_id", S),
                 ("seller_id", S), ("shipping_limit_date", T), ("price", D),
                 ("freight_value", D)),
    source_key="id",
    pipeline_key=("order_id", "product_id"),
    captured=("order_id", "product_id", "price", "freight_value"),
    rules=(
        Rule(lambda c: text_ok(c("order_id"), 50), "Invalid order ID"),
        Rule(lambda c: text_ok(c("product_id"), 50), "Invalid product ID"),
        Rule(lambda c: in_range(c("price"), 0, MAX_ITEM_AMOUNT), "Invalid price"),
        Rule(lambda c: in_range(c("freight_value"), 0, MAX_ITEM_AMOUNT),
             "Invalid freight value"),
    ),
    derive=_items_derive,
    record_key="order_id",
    text_limits={"order_id": 50, "product_id": 50, "seller_id": 50},
)

PAYMENTS = Entity(
    name="payments",
    feed="payment_feed",
    image=_image(("id", L), ("order_id", S), ("payment_sequential", I),
                 ("payment_type", S), ("payment_installments", I),
                 ("payment_value", D)),
    source_key="id",
    pipeline_key=("order_id", "payment_type"),
    captured=("order_id", "payment_type", "payment_value"),
    rules=(
        Rule(lambda c: text_ok(c("order_id"), 50), "Invalid order ID"),
        Rule(lambda c: c("payment_type").isin(PAYMENT_TYPES), "Invalid payment type"),
        Rule(lambda c: c("payment_value").isNotNull() & (c("payment_value") > 0),
             "Invalid payment value"),
        Rule(lambda c: c("payment_value").isNotNull()
             & (c("payment_value") <= MAX_PAYMENT_VALUE), "Payment value too high"),
    ),
    derive=lambda c: [
        ("payment_category", banded(c("payment_value"), PAYMENT_BANDS, PAYMENT_DEFAULT)),
        ("is_high_value", c("payment_value") > HIGH_VALUE_ABOVE),
    ],
    record_key="order_id",
    text_limits={"order_id": 50, "payment_type": 20},
    # At most four valid payment types per order: partitioning by order_id
    # alone cannot concentrate more rows than the orders table does.
    partition_key=("order_id",),
)

REVIEWS = Entity(
    name="reviews",
    feed="review_feed",
    image=_image(("review_id", S), ("order_id", S), ("review_score", I),
                 ("review_comment_title", S), ("review_comment_message", S),
                 ("review_creation_date", T), ("review_answer_timestamp", T)),
    source_key="review_id",
    pipeline_key=("order_id",),
    captured=("order_id", "review_score"),
    rules=(
        Rule(lambda c: text_ok(c("order_id"), 50), "Invalid order ID"),
        Rule(lambda c: in_range(c("review_score"), 1, 5),
             "Invalid review score (must be 1-5)"),
    ),
    derive=lambda c: [
        ("review_category", review_category(c("review_score"))),
        ("is_positive_review", c("review_score") >= 3),
    ],
    record_key="order_id",
    text_limits={"review_id": 50, "order_id": 50, "review_comment_title": 500},
)

PRODUCTS = Entity(
    name="products",
    hot_references=True,
    feed="product_feed",
    image=_image(("product_id", S), ("product_category_name", S),
                 ("product_name_lenght", I), ("product_description_lenght", I),
                 ("product_photos_qty", I), ("product_weight_g", D),
                 ("product_length_cm", D), ("product_height_cm", D),
                 ("product_width_cm", D)),
    source_key="product_id",
    pipeline_key=("product_id",),
    captured=("product_id", "product_category_name"),
    rules=(
        Rule(lambda c: text_ok(c("product_id"), 50), "Invalid product ID"),
        Rule(lambda c: text_ok(c("product_category_name"), 100), "Invalid category name"),
    ),
    derive=lambda c: [("category_group", category_group(c("product_category_name")))],
    record_key="product_id",
    text_limits={"product_id": 50, "product_category_name": 100},
)

CUSTOMERS = Entity(
    name="customers",
    hot_references=True,
    feed="customer_feed",
    image=_image(("customer_id", S), ("customer_unique_id", S),
                 ("customer_zip_code_prefix", S), ("customer_city", S),
                 ("customer_state", S)),
    source_key="customer_id",
    pipeline_key=("customer_id",),
    captured=("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    rules=(
        Rule(lambda c: text_ok(c("customer_id"), 50), "Invalid customer ID"),
        Rule(lambda c: text_ok(c("customer_unique_id"), 50), "Invalid customer unique ID"),
        Rule(lambda c: text_ok(c("customer_city"), 100), "Invalid customer city"),
        Rule(lambda c: text_ok(c("customer_state"), 10), "Invalid customer state"),
    ),
    derive=lambda c: [("state_region", state_region(c("customer_state")))],
    record_key="customer_id",
    text_limits={"customer_id": 50, "customer_unique_id": 50,
                 "customer_zip_code_prefix": 10, "customer_city": 100,
                 "customer_state": 10},
)

# Processing and reporting order of the entities.
ALL = (ORDERS, ORDER_ITEMS, PRODUCTS, REVIEWS, PAYMENTS, CUSTOMERS)
BY_NAME = {e.name: e for e in ALL}
