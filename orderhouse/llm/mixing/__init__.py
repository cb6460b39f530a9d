"""Mix sources to target weights in blocks of words, using only DataFrame functions."""

from orderhouse.llm.mixing.mix import Mix
from orderhouse.llm.mixing.recipe import MixRecipe

__all__ = ["Mix", "MixRecipe"]
