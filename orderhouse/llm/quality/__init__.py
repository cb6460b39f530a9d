"""A weakly supervised quality classifier, trained from heuristics without manual labels."""

from orderhouse.llm.quality.classifier import QualityModel
from orderhouse.llm.quality.labellers import LABELLERS, Labeller

__all__ = ["LABELLERS", "Labeller", "QualityModel"]
