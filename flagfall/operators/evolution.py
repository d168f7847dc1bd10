"""Schema evolution helpers for added or dropped columns and changes in column case or type."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from flagfall.operators.combine import union_all
from flagfall.schemas import Columns, quoted

# Each chain is ordered from narrowest to widest. Any other type mismatch widens to string.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint", "double"),
    ("date", "timestamp_ntz", "timestamp"),
)


def wider_type(left: str, right: str) -> str:
    """Return the narrowest common type. All-null columns may be typed as void, which widens to any type."""
    if right in (left, "void"):
        return left
    if left == "void":
        return right
    dtypes = {"double" if dtype == "float" else dtype for dtype in (left, right)}
    for chain in _TYPE_WIDENING_CHAINS:
        if dtypes.issubset(chain):
            return max(dtypes, key=chain.index)
    return "string"


def merge_schemas(schemas: Iterable[Columns]) -> dict[str, str]:
    """Merge ``schemas`` case-insensitively, keeping each column's first-seen casing and widest type."""
    canonical_names: dict[str, str] = {}
    columns: dict[str, str] = {}
    for schema in schemas:
        for source_name, dtype in schema.items():
            name = canonical_names.setdefault(source_name.lower(), source_name)
            columns[name] = wider_type(columns.get(name, dtype), dtype)
    return columns


def align(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns`` from ``df``, matching names case-insensitively. Missing columns are null."""
    source_cols = {name.lower(): quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(name.lower(), 'NULL')} AS {dtype}) AS {quoted(name)}"
            for name, dtype in columns.items()
        )
    )


def union_with_schema_evolution(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` under their merged schema, widening types so that no value is cast to null."""
    columns = merge_schemas(dict(df.dtypes) for df in dfs)
    return union_all(align(df, columns) for df in dfs)
