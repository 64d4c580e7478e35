"""Column expressions for business codes and report flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    rtrim,
    upper,
    when,
)


def normalize_code(code: Column | str) -> Column:
    """Normalize a code for comparison, since the source systems ignore case and trailing spaces."""
    return upper(rtrim(code))


def normalize_code_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Apply `normalize_code` to the given columns."""
    return df.withColumns({name: normalize_code(name) for name in columns})


def to_yn_flag(condition: Column) -> Column:
    """Return Y if the condition is true, or N if it is false or null."""
    return when(condition, "Y").otherwise("N")


def has_bit(flags: Column | str, bit: int) -> Column:
    """Check whether a bit is set in a bitmask, treating a null mask as 0."""
    return coalesce(flags, lit(0)).bitwiseAND(bit) != 0


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true for a row, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
