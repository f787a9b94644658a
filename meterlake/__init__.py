"""Clean, store, report on and model taxi meter records with Apache Spark."""

from meterlake.operators.cleaning import Bounds, clean
from meterlake.operators.enrichment import enrich, prepare
from meterlake.session import build_session
from meterlake.sources.deliveries import load_delivery
from meterlake.sources.store import TripStore

__all__ = [
    "Bounds",
    "TripStore",
    "build_session",
    "clean",
    "enrich",
    "load_delivery",
    "prepare",
]
