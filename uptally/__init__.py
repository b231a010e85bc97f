"""Compute service availability and engineer bonuses from issue history and alerts with Spark."""

from uptally.periods import Months, Period
from uptally.rules import Rules
from uptally.session import build_session
from uptally.sources.inputs import Inputs

__all__ = ["Inputs", "Months", "Period", "Rules", "build_session"]
