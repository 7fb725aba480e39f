"""Default parameters shared by the plans."""

import getpass
from datetime import datetime
from decimal import Decimal

PRODUCT_PREFIX = "Mountain"
PRICE_FLOOR = Decimal(100)

DATABASE = "shop_main"


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return `run_time`, defaulting to the current time."""
    return run_time or datetime.now()


def resolve_user(user: str | None) -> str:
    """Return `user`, defaulting to the current OS user."""
    return user or getpass.getuser()
