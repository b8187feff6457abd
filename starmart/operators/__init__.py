"""Table rules (``DataFrame -> DataFrame``) and distributed ordered operators."""

from starmart.operators.ordered import expand_counts, global_row_number, next_in_group
from starmart.operators.tables import (
    INDEX_COLUMNS,
    clean_generic,
    col,
    distinct_rows,
    drop_duplicate_rows,
    drop_empty_rows,
    drop_index_columns,
    drop_sparse_columns,
    fill_counts,
    fill_threshold,
    is_date_column,
    parse_date_columns,
    require_keys,
    scrub_table,
    union_by_name,
    with_columns,
)

__all__ = [
    "INDEX_COLUMNS",
    "clean_generic",
    "col",
    "distinct_rows",
    "drop_duplicate_rows",
    "drop_empty_rows",
    "drop_index_columns",
    "drop_sparse_columns",
    "expand_counts",
    "fill_counts",
    "fill_threshold",
    "global_row_number",
    "is_date_column",
    "next_in_group",
    "parse_date_columns",
    "require_keys",
    "scrub_table",
    "union_by_name",
    "with_columns",
]
