"""Display labels and text normalization for names and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(text: Column | str) -> Column:
    """Replace spaces with underscores for display in the name graph."""
    return F.replace(text, F.lit(" "), F.lit("_"))


def employee_label(
    person_id_col: str = "person_id", title_col: str = "employment_title"
) -> Column:
    """Format `person_id:title` as a display name, treating a null title as an empty string."""
    return display_name(
        F.concat_ws(":", person_id_col, F.coalesce(title_col, F.lit("")))
    )


def normalize_text(text: Column | str, separator_pattern: str = r"[ \t]+") -> Column:
    """Lowercase the text, replace each match of `separator_pattern` with a space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), separator_pattern, " "))


def normalize_words(text: Column | str) -> Column:
    """Normalize the text to lowercase alphanumeric words separated by single spaces."""
    return normalize_text(text, r"[^\p{L}\p{M}\p{N}]+")


def ngrams(text: Column | str, n: int) -> Column:
    """Extract the distinct character n-grams of `n` code points in a single pass over the text."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
    )
