"""Custom exceptions raised by the jobs."""


class ControlTotalError(RuntimeError):
    """A job's output totals do not reconcile with its input, so nothing was published."""


class DeliveryError(RuntimeError):
    """A streaming checkpoint is inconsistent with the data committed to the target table."""


def check_control_total(description: str, expected: object, actual: object) -> None:
    """Raise ControlTotalError if the post-write total differs from the pre-write total."""
    if expected != actual:
        raise ControlTotalError(f"{description}: expected {expected}, found {actual}")
