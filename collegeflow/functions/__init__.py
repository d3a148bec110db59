"""Column expressions shared by the operators."""

from collegeflow.functions.missing import is_missing
from collegeflow.functions.text import CLEAN_NAME_PATTERN, clean_name, normalise_state

__all__ = ["CLEAN_NAME_PATTERN", "clean_name", "is_missing", "normalise_state"]
