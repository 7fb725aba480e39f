"""Step logging for multi-step jobs, used to resume interrupted runs."""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tillkeeper.operators.rows import create_small_df
from tillkeeper.sources.store import Store

log = logging.getLogger(__name__)

STEP_LOG = "step_log"
STEP_LOG_SCHEMA = (
    "run_id string, step_name string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "outcome string"
)


def run_step(
    store: Store,
    run_id: str,
    step_name: str,
    action: Callable[[], Any],
    retries: int = 0,
    is_due_again: Callable[[], bool] = lambda: False,
) -> Any:
    """Run a step unless it already succeeded in this run and is not due again; return its result.

    Every attempt is logged in the store with its start, end and outcome. The result must be JSON
    serializable. Steps must be idempotent, as a run can stop before a completed step is logged.
    """
    step_key = {"run_id": run_id, "step_name": step_name}
    success_filter = step_key | {"outcome": "succeeded"}
    attempts = store.notes.get(STEP_LOG, [])
    successful_attempts = [
        entry for entry in attempts if success_filter.items() <= entry.items()
    ]
    if successful_attempts and not is_due_again():
        return successful_attempts[-1]["result"]
    for _ in range(retries):
        try:
            return _run_logged_step(store, step_key, action)
        except Exception:
            log.exception("%s: %s failed and is tried again", run_id, step_name)
    return _run_logged_step(store, step_key, action)


def step_history(store: Store) -> DataFrame:
    """Return all step attempts. An outcome of 'started' means interrupted or still running."""
    return create_small_df(store.spark, store.notes.get(STEP_LOG, []), STEP_LOG_SCHEMA)


def _run_logged_step(store: Store, step_key: dict, action: Callable[[], Any]) -> Any:
    previous_entries = store.notes.get(STEP_LOG, [])
    entry = step_key | {"started_at": _now_iso()}

    def log_outcome(outcome: str, **details: Any) -> None:
        log.info("%s: %s %s", step_key["run_id"], step_key["step_name"], outcome)
        store.publish(
            notes={
                STEP_LOG: [*previous_entries, entry | details | {"outcome": outcome}]
            }
        )

    log_outcome("started")
    try:
        result = action()
    except Exception:
        log_outcome("failed", ended_at=_now_iso())
        raise
    log_outcome("succeeded", ended_at=_now_iso(), result=result)
    return result


def _now_iso() -> str:
    return datetime.now().isoformat(timespec="milliseconds")
