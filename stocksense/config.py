"""Run parameters of the jobs, as frozen dataclasses.

Run date, business zone, clock and user are arguments so that a run can be
repeated exactly.  Defaults are the shipped business settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Business zone of the stores and of the ERP wall-clock texts.
BUSINESS_ZONE = "Europe/Paris"
# Zone in which e-commerce and ERP local date-time texts are written.
ORDER_TEXT_ZONE = "Europe/Madrid"

# Purchase-order types that count as inbound supply.
ORDER_TYPES = ("ZACT", "ZADT", "ZGPT", "ZCCP", "ZAXP", "ZAC1", "ZADE", "ZAS1", "ZATP")
# Store capacities that make a store prepare e-commerce orders.
PP_CAPACITIES = (5, 6, 7, 8, 9)
# Values of the sale indicator that mark a sale article (null also does).
SALE_INDICATORS = ("", "S")
# (article type, category) of single-parent purchase articles.
SINGLE_PARENT_TYPE = ("ZVLG", "12")
# (article type, category) pairs of boxes and prepacks.
BOX_TYPES = (("ZTEX", "11"), ("ZBOX", "12"))
# Rotation class (lower case) to percentage of stock that may be promised.
ROTATION_PCT = {"a+": 20.0, "a": 40.0, "b": 60.0, "c": 80.0}


@dataclass(frozen=True)
class AtpParams:
    """Parameters of the planning-base and ATP jobs."""

    run_day: dt.date
    zone: str = BUSINESS_ZONE
    days_to_project: int = 14
    stock_type: int = 1
    sales_code: str = "600"
    order_types: tuple[str, ...] = ORDER_TYPES
    pp_capacities: tuple[int, ...] = PP_CAPACITIES
    sale_indicators: tuple[str, ...] = SALE_INDICATORS
    single_parent_type: tuple[str, str] = SINGLE_PARENT_TYPE
    box_types: tuple[tuple[str, str], ...] = BOX_TYPES
    rotation_pct: dict = field(default_factory=lambda: dict(ROTATION_PCT))
    default_rotation: str = "b"
    default_unit: str = "EA"
    fresh_sector: str = "02"
    nsp_range: tuple[float, float] = (20.0, 80.0)
    nst_range: tuple[float, float] = (10.0, 90.0)
    default_nsp: float = 100.0
    default_nst: float = 100.0
    forecast_days: int = 103
    max_days_to_project: int = 100

    @property
    def horizon(self) -> int:
        """D: projected days, capped at the maximum the tables hold."""
        return max(0, min(self.days_to_project, self.max_days_to_project))

    def with_horizon(self, days: int) -> "AtpParams":
        from dataclasses import replace

        return replace(self, days_to_project=days)


@dataclass(frozen=True)
class RunContext:
    """Clock and user stamped into audit columns and the run log."""

    clock: dt.datetime
    user: str
    process_id: str = ""


# Food e-commerce sites: their article code is the short id plus "0000".
FOOD_SITES = ("bodegaSite", "basicSite")
# Order types that never reserve stock.
EXCLUDED_ORDER_TYPES = ("Marketplace",)

# Reservation actions per site and folded order state:
# (site_id, folded state, action, status written to the reservation).
RESERVATION_ACTIONS = (
    ("bodegaSite", "CREADO", "ALTA", "PICK_PENDING"),
    ("bodegaSite", "EN PREPARACION", "ALTA", "PICK_PENDING"),
    ("bodegaSite", "ENTREGADO", "BAJA", None),
    ("bodegaSite", "CANCELADO", "BAJA", None),
    ("basicSite", "CREADO", "ALTA", "PICK_PENDING"),
    ("basicSite", "EN PREPARACION", "ALTA", "PICK_PENDING"),
    ("basicSite", "ENTREGADO", "BAJA", None),
    ("basicSite", "CANCELADO", "BAJA", None),
    ("bazarSite", "SUBMITTED", "ALTA", "PICK_PENDING"),
    ("bazarSite", "SPLIT", "ALTA", "PICK_PENDING"),
    ("bazarSite", "SHIPPED", "BAJA", None),
    ("bazarSite", "DELIVERED", "BAJA", None),
    ("bazarSite", "CANCELLED", "BAJA", None),
)
