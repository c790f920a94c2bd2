"""Composed jobs: the moving average, the file-to-table load and ready-made jobs."""
from fxpanes.plans.moving_average import moving_average, moving_spread

__all__ = [ "moving_average", "moving_spread"]
