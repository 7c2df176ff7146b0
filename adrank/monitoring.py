"""Job metrics, reported through the ``adrank`` logger at INFO level."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

logger = logging.getLogger("adrank")


@contextmanager
def logged_write(rows: DataFrame, target: str) -> Iterator[DataFrame]:
    """Log the row count and duration of a write to ``target``.

    The ``with`` block must write the yielded DataFrame, whose rows are counted during the write.
    This reveals a day with no staged rows, or a load that shrank a table, without a second scan.
    """
    if not logger.isEnabledFor(logging.INFO):
        yield rows
        return
    observation = Observation()
    start = time.monotonic()
    yield rows.observe(observation, count("*").alias("rows"))
    elapsed = time.monotonic() - start

    def log_metrics() -> None:
        logger.info(
            "wrote %d rows to %s in %.1f s", observation.get["rows"], target, elapsed
        )

    # A busy application may drop the listener event with the count, so time out rather than hang.
    log_thread = Thread(target=log_metrics, daemon=True)
    log_thread.start()
    log_thread.join(timeout=10)
