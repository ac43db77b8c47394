"""Column names and types shared across the library."""

# Raw sale line columns, in point-of-sale export order.
TEXT_COLUMNS = (
    "date",
    "billed_by",
    "number",
    "category",
    "brand",
    "name",
    "saleUnitPrice",
    "quantity",
    "totalAmount",
    "sku",
    "code",
    "customerName",
    "customerMobile",
)
TEXT_SCHEMA = ", ".join(f"{name} string" for name in TEXT_COLUMNS)

NUMERIC_COLUMNS = ("saleUnitPrice", "quantity", "totalAmount")

# A line must have a value in each of these columns to be included in reports.
ESSENTIAL_COLUMNS = ("brand", "category", "saleUnitPrice", "name")

# A sheet's schema must include these columns for cleaning to run.
REQUIRED_COLUMNS = ("date", "billed_by", *ESSENTIAL_COLUMNS)

BRAND_KEYS = ("category", "brand")
PRODUCT_KEYS = ("category", "brand", "name")

# Identifies a product regardless of the category it was sold under.
ARTICLE_KEYS = ("brand", "name")

CUSTOMER_KEY = "customer_display"

# Money and quantities are decimals, so that sums and ties do not depend on partitioning.
NUMERIC_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"
