"""Declarative table contracts for the four raw commerce feeds.

A contract names a feed's business columns in file order, how each is typed,
which must be present, and how accepted values are normalised. Validation
rules, typing, de-duplication and normalisation are all generated from it, so
a new feed needs a new contract, not new code.

Rule order is fixed: required columns (in the order listed), then date
columns, then numeric columns in column order, then required measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.parse import blank, invalid_date, parse_date, to_decimal, to_whole
from ledgerline.functions.text import fold

# Landing columns added to every delivered row: the file it came in, its line
# in that file, and when the file was loaded.
LANDING_COLUMNS = ("source_file", "source_line", "loaded_at")

# Row order used to decide which version of a record is the latest.
ARRIVAL_ORDER = ("loaded_at", "source_file", "source_line")


@dataclass(frozen=True)
class FeedColumn:
    """One business column of a feed.

    kind is "text", "date", "decimal" or "whole". Dates stay text until after
    de-duplication; numbers are typed before it. ``fold`` trims and lower-cases
    the accepted value; ``default`` replaces a NULL after folding.
    """

    name: str
    kind: str = "text"
    precision: int = 18
    scale: int = 2
    fold: bool = False
    default: object = None

    def typed(self) -> Column:
        c = F.col(self.name)
        if self.kind == "decimal":
            return to_decimal(c, self.precision, self.scale).alias(self.name)
        if self.kind == "whole":
            return to_whole(c).alias(self.name)
        return c.alias(self.name)

    def normalised(self) -> Column:
        c = F.col(self.name)
        if self.kind == "date":
            c = parse_date(c)
        if self.fold:
            c = fold(c)
        if self.default is not None:
            c = F.coalesce(c, F.lit(self.default).cast(self._type()))
        return c.alias(self.name)

    def _type(self) -> str:
        if self.kind == "decimal":
            return f"decimal({self.precision},{self.scale})"
        if self.kind == "whole":
            return "int"
        if self.kind == "date":
            return "date"
        return "string"


@dataclass(frozen=True)
class FeedContract:
    """Contract of one raw feed: its columns, rules and identity."""

    table: str
    feed: str
    key: str
    columns: tuple[FeedColumn, ...]
    required: tuple[str, ...] = ()
    required_measures: tuple[str, ...] = ()
    event_date: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def rules(self) -> list[tuple[str, Column]]:
        """(label, failing condition) pairs in reporting order."""
        out: list[tuple[str, Column]] = []
        for name in self.required:
            out.append((f"missing_required_{name}", blank(F.col(name))))
        for c in self.columns:
            if c.kind == "date":
                out.append((f"invalid_{c.name}", invalid_date(F.col(c.name))))
        for c in self.columns:
            if c.kind in ("decimal", "whole"):
                raw = F.col(c.name)
                out.append((f"invalid_numeric_{c.name}", ~blank(raw) & c.typed().isNull()))
        for name in self.required_measures:
            out.append((f"missing_{name}", blank(F.col(name))))
        return out

    def labels(self) -> list[str]:
        return [label for label, _ in self.rules()]

    def typed_columns(self) -> list[Column]:
        return [c.typed() for c in self.columns]

    def normalised_columns(self) -> list[Column]:
        return [c.normalised() for c in self.columns]


ORDERS = FeedContract(
    table="order_feed",
    feed="orders",
    key="order_id",
    columns=(
        FeedColumn("order_id"),
        FeedColumn("customer_id"),
        FeedColumn("order_date", "date"),
        FeedColumn("status"),
        FeedColumn("total_amount", "decimal", 18, 2),
        FeedColumn("discount_pct", "decimal", 7, 4, default=0),
    ),
    required=("order_id", "customer_id"),
    required_measures=("total_amount",),
    event_date="order_date",
)

ORDER_LINES = FeedContract(
    table="order_line_feed",
    feed="order_items",
    key="item_id",
    columns=(
        FeedColumn("item_id"),
        FeedColumn("order_id"),
        FeedColumn("product_id"),
        FeedColumn("quantity", "whole"),
        FeedColumn("unit_price", "decimal", 18, 2),
        FeedColumn("category", fold=True, default="unknown"),
    ),
    required=("item_id", "order_id"),
)

CUSTOMERS = FeedContract(
    table="customer_feed",
    feed="customers",
    key="customer_id",
    columns=(
        FeedColumn("customer_id"),
        FeedColumn("signup_date", "date"),
        FeedColumn("country"),
        FeedColumn("customer_tier", fold=True),
        FeedColumn("email"),
    ),
    required=("customer_id",),
    event_date="signup_date",
)

RETURNS = FeedContract(
    table="return_feed",
    feed="returns",
    key="return_id",
    columns=(
        FeedColumn("return_id"),
        FeedColumn("order_id"),
        FeedColumn("return_date", "date"),
        FeedColumn("reason"),
        FeedColumn("refund_amount", "decimal", 18, 2),
    ),
    required=("return_id", "order_id"),
    event_date="return_date",
)

# The four feeds in reporting order.
FEEDS = (ORDERS, ORDER_LINES, CUSTOMERS, RETURNS)
BY_FEED = {c.feed: c for c in FEEDS}
