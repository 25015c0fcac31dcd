"""Business constants of the costing model, in one frozen object.

The defaults are the rules the warehouse has always applied; callers pass a
modified copy (``dataclasses.replace``) to price a what-if scenario.
"""

from __future__ import annotations

from dataclasses import dataclass

# Indonesian month names, January to December, as shown on every report.
MONTH_NAMES_ID = (
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
)

# Values an upload uses for "no value"; compared after trimming white space.
MISSING_MARKERS = ("#N/A", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")


@dataclass(frozen=True)
class CostingConfig:
    # Grams one freight sack carries when a product's sack capacity is unknown.
    sack_grams: float = 10000.0
    # Capacity used when a line finds no usable capacity after the product join.
    fallback_capacity: float = 1.0
    # Lower-case words of a tariff's basis text; shipment wins when both appear.
    shipment_keyword: str = "pengiriman"
    sack_keyword: str = "karung"
    # Overhead (e.g. electricity) per unit; no data feeds it yet.
    overhead_per_unit: float = 0.0
    # Margin bands: high from ``high_margin``, medium from ``low_margin``.
    high_margin: float = 30.0
    low_margin: float = 10.0
    # Gross-margin target the regional and product reports compare with.
    margin_target: float = 30.0
    # Length of the top-products list.
    top_k: int = 5
    month_names: tuple[str, ...] = MONTH_NAMES_ID
    missing_markers: tuple[str, ...] = MISSING_MARKERS


DEFAULT_CONFIG = CostingConfig()
