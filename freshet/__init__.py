"""Materialized models on Spark that are always up to date at read time."""

from freshet.lake import Lake
from freshet.operators.joins import Dimension, Fact
from freshet.operators.layers import Layers
from freshet.plans.limits import Limits
from freshet.plans.project import Project
from freshet.plans.warehouse import Warehouse
from freshet.session import build_session
from freshet.sources.versioned import Source

__version__ = "0.1.0"

__all__ = [
    "Dimension",
    "Fact",
    "Lake",
    "Layers",
    "Limits",
    "Project",
    "Source",
    "Warehouse",
    "build_session",
]
