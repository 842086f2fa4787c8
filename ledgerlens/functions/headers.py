"""Header normalisation and the alias lists of the canonical sales columns.

Uploaded files name their columns freely ("Order Date", " Order_Date ",
"Discount (%)").  Every header is normalised first, and the normalised text is
matched against a short alias list per canonical column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight required columns, in canonical order, spelled as normalised text.
REQUIRED = [
    "order date",
    "region",
    "category",
    "sales",
    "profit",
    "discount",
    "order id",
    "customer name",
]

# Aliases of each required column, as normalised text; the first alias is the
# column's own name.
ALIASES = {
    "order date": ["order date", "orderdate", "date", "order date order date", "order date date"],
    "region": ["region", "state", "territory", "region state"],
    "category": ["category", "product category", "category name", "category type"],
    "sales": ["sales", "sale", "amount", "total sales", "sales amount"],
    "profit": ["profit", "profit amount", "net profit"],
    "discount": ["discount", "discounts", "discount percent", "discount rate"],
    "order id": ["order id", "orderid", "order number", "order no", "order"],
    "customer name": ["customer name", "customer", "customer id name", "customer id"],
}

# Text whose presence in a normalised header marks a product column.
PRODUCT_MARK = "product"


def column_name(required: str) -> str:
    """Snake-case name of a required column: 'order date' -> 'order_date'."""
    return required.replace(" ", "_")


def normalize_header(c: Column) -> Column:
    """Lower-case, spell '%' as ' percent ', collapse every run of characters
    outside a-z0-9 into one space, and trim."""
    lowered = F.lower(c)
    spelled = F.regexp_replace(lowered, "%", " percent ")
    collapsed = F.regexp_replace(spelled, "[^a-z0-9]+", " ")
    return F.trim(collapsed)
