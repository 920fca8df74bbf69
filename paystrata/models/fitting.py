"""Convergence checks for model training. A fit that does not converge raises an error."""

import logging

log = logging.getLogger(__name__)

# MLlib requires an iteration limit; this one is far above what a converging fit needs.
RUNAWAY_STEPS = 5000


class NotConverged(RuntimeError):
    """Raised when a fit does not converge within ``RUNAWAY_STEPS`` iterations."""


def require_converged(model_name: str, iterations: int) -> None:
    if iterations >= RUNAWAY_STEPS:
        raise NotConverged(f"{model_name} did not settle in {iterations} steps")
    log.info("%s settled in %d steps", model_name, iterations)
