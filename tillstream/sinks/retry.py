"""Retry writes with exponential backoff on transient store failures."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tillstream.log_format import RETRIES_EXHAUSTED_MESSAGE, RETRY_MESSAGE

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Python exception types raised by database and file system failures.
STORE_ERRORS = (Py4JJavaError, PySparkException, OSError)

# Retryable SQLSTATE classes: connection, rollback, resources, operator intervention, system error.
_TRANSIENT_SQL_STATES = ("08", "40", "53", "57", "58")
_TRANSIENT_CLASSES = {
    "java.io.IOException",
    "java.sql.SQLRecoverableException",
    "java.sql.SQLTransientException",
    "java.util.concurrent.TimeoutException",
}
# Substrings of Spark error messages that indicate executor loss.
_EXECUTOR_LOSS_MARKERS = ("ExecutorLostFailure", "FetchFailed")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts and exponential backoff settings."""

    attempts: int = 3
    first_wait_seconds: float = 1.0
    growth: float = 2.0
    max_wait_seconds: float = 30.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("A write needs at least one attempt")

    def waits(self) -> Iterator[float]:
        """Yield the backoff delay in seconds before each retry."""
        for retry_index in range(self.attempts - 1):
            yield min(
                self.first_wait_seconds * self.growth**retry_index,
                self.max_wait_seconds,
            )

    def run(self, action: Callable[[], Result]) -> Result:
        """Run an idempotent action, raising on a permanent error or once retries are exhausted."""
        for attempt, delay in enumerate([*self.waits(), None], start=1):
            try:
                return action()
            except STORE_ERRORS as error:
                if not _is_transient(error):
                    raise
                if delay is None:
                    log.error(
                        "%s %d attempts: %s",
                        RETRIES_EXHAUSTED_MESSAGE,
                        attempt,
                        _summarize_error(error),
                    )
                    raise
                warning = RETRY_MESSAGE.format(attempt=attempt, attempts=self.attempts)
                log.warning(
                    "%s: %s; next try in %g s", warning, _summarize_error(error), delay
                )
            sleep(delay)


DEFAULT_RETRY_POLICY = RetryPolicy()


def _is_transient(error: Exception) -> bool:
    """Return whether an error was caused by an outage rather than by the data or the query."""
    if isinstance(error, OSError):
        return True
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        class_names = set(_class_names(cause))
        sql_state = "java.sql.SQLException" in class_names and cause.getSQLState() or ""
        if (
            class_names & _TRANSIENT_CLASSES
            or sql_state.startswith(_TRANSIENT_SQL_STATES)
            or any(marker in cause.toString() for marker in _EXECUTOR_LOSS_MARKERS)
        ):
            return True
        cause = cause.getCause()
    return False


def _class_names(java_object) -> Iterator[str]:
    java_class = java_object.getClass()
    while java_class is not None:
        yield java_class.getName()
        java_class = java_class.getSuperclass()


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
