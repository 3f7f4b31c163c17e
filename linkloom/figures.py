"""Metrics reported on job completion."""

from __future__ import annotations

import json
import logging

Metrics = dict[str, int | float | str | None]

_log = logging.getLogger("linkloom")


def log_metrics(job: str, **metrics: int | float | str | None) -> Metrics:
    """Log the metrics as a single JSON line to the ``linkloom`` logger and return them."""
    _log.info("%s %s", job, json.dumps(metrics))
    return metrics
