"""The time of a load."""

from __future__ import annotations

import datetime as dt


def load_time() -> dt.datetime:
    """Now, with its time zone, so that Spark stores the same instant wherever the driver runs."""
    return dt.datetime.now(dt.timezone.utc)
