"""Language identification that selects the language whose model compresses a text best."""

from orderhouse.llm.language.identification import LanguageModel

__all__ = ["LanguageModel"]
