"""Composed jobs: the build graph from landings to staging, marts and checks."""

from wagepulse.plans.build import StatsBuild

__all__ = ["StatsBuild"]
