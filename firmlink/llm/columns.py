"""Helpers for reading input columns and passing them through without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def alias_passthrough_columns(input_df: DataFrame) -> list[Column]:
    """Alias the input columns so their names cannot collide with an operator's columns."""
    return [
        quoted_col(name).alias(alias)
        for name, alias in get_passthrough_aliases(input_df).items()
    ]


def get_passthrough_aliases(input_df: DataFrame) -> dict[str, str]:
    return {name: f"carried_{index}" for index, name in enumerate(input_df.columns)}


def restore_passthrough_columns(
    rows: DataFrame, input_df: DataFrame, /, **added: Column
) -> DataFrame:
    """Select the passthrough columns from `rows` under their original names in `input_df`.

    Each column in `added` replaces the input column with the same name (case-insensitive),
    or is appended if there is no match.
    """
    columns = {
        name: F.col(alias) for name, alias in get_passthrough_aliases(input_df).items()
    }
    original_names = {name.lower(): name for name in columns}
    columns |= {
        original_names.get(name.lower(), name): column for name, column in added.items()
    }
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, backtick-quoted to escape special characters."""
    return F.col("`" + name.replace("`", "``") + "`")
