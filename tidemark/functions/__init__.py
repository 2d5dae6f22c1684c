"""Column expressions and small DataFrame helpers shared by the operators (built-in Spark only, no Python UDFs)."""

from tidemark.functions.columns import (
    default_for,
    fill_nulls,
    strip_key_text,
    utc_day,
)
from tidemark.functions.sizing import written_side
