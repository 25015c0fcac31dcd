"""Reading the source sheets and storing and reading the warehouse tables."""

from landed_margin.sources.readers import (
    SourceTables,
    read_customers,
    read_freight_tariffs,
    read_order_lines,
    read_products,
    read_source,
    read_sources,
)

__all__ = [
    "SourceTables", "read_customers", "read_freight_tariffs", "read_order_lines",
    "read_products", "read_source", "read_sources",
]
