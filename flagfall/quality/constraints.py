"""Data quality checks. Each check can list its violations, and a table's failures are counted in one pass."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of
from flagfall.operators.combine import broadcast_if_small, union_all
from flagfall.schemas import Columns, quoted
from flagfall.session import create_local_df

# Parent tables referenced by relationship checks, keyed by name.
ParentTables = Mapping[str, DataFrame]

# Parents with more IDs than this are joined instead, since a literal list would bloat the plan sent to every task.
MAX_COLLECTED_IDS = 5_000


class ContractError(Exception):
    """Raised when a table's columns do not match its schema contract."""


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of ``columns``."""
    return df.filter(any_of(map(F.isnull, columns)))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null values of ``key``, with their ``row_count``."""
    return _count_values(df.filter(F.isnotnull(key)), key).filter(
        F.col("row_count") > 1
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the values of ``column`` that are not in ``values``, with their ``row_count``. Nulls pass."""
    return _count_values(df.filter(~F.col(column).isin(*values)), column)


def check_relationship(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows of ``child`` whose non-null ``foreign_key`` has no match in ``parent``."""
    parent_keys = broadcast_if_small(
        parent.select(F.col(parent_key).alias("_parent_key"))
    )
    return child.filter(F.isnotnull(foreign_key)).join(
        parent_keys, F.col(foreign_key) == F.col("_parent_key"), "left_anti"
    )


def check_contract(df: DataFrame, expected_schema: Columns) -> DataFrame:
    """Return the missing, extra and mistyped columns of ``df`` relative to ``expected_schema``, ignoring order."""
    schema = "column_name string, violation string, expected_dtype string, actual_dtype string"
    return create_local_df(
        df.sparkSession, _find_contract_violations(df, expected_schema), schema
    )


def enforce_contract(df: DataFrame, expected_schema: Columns) -> DataFrame:
    """Return ``df`` if it matches ``expected_schema``; otherwise raise ``ContractError`` before anything is written."""
    violations = _find_contract_violations(df, expected_schema)
    if violations:
        raise ContractError(
            "; ".join(f"{name} is {violation}" for name, violation, *_ in violations)
        )
    return df


@dataclass(frozen=True)
class NotNull:
    """Not-null check. Counts one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    column: str

    def violations(self, df: DataFrame, parents: ParentTables) -> DataFrame:
        return check_not_null(df, [self.column])


@dataclass(frozen=True)
class Unique:
    """Uniqueness check. Counts one failure per duplicated value."""

    name: ClassVar[str] = "unique"
    column: str

    def violations(self, df: DataFrame, parents: ParentTables) -> DataFrame:
        return check_unique(df, self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Accepted values check. Counts one failure per distinct value not in ``values``."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple

    def violations(self, df: DataFrame, parents: ParentTables) -> DataFrame:
        return check_accepted_values(df, self.column, self.values)


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check. Counts one failure per row whose non-null foreign key is not in the parent."""

    name: ClassVar[str] = "relationships"
    column: str
    parent: str
    parent_key: str

    def violations(self, df: DataFrame, parents: ParentTables) -> DataFrame:
        return check_relationship(
            df, self.column, parents[self.parent], self.parent_key
        )


Check = NotNull | Unique | AcceptedValues | Relationship


class FailureCounter:
    """Counts the rows that fail each check during a write, to avoid reading the table back.

    Skips checks that cannot be evaluated per row: uniqueness, and relationships whose parent keys are not a
    short list of integer IDs.
    """

    def __init__(self, checks: Sequence[Check], parents: ParentTables):
        self._checks = checks
        self._parents = parents
        self._watched: list[Check] = []
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach failure count metrics to ``df`` without changing its rows.

        Make this the last step before a single write, so that retried tasks are counted only once.
        """
        conditions = _row_level_violation_conditions(
            [check for check in self._checks if check.column in df.columns],
            self._parents,
        )
        self._watched = list(conditions)
        # ``count_if`` would make Spark copy each whole row twice, to add the conditions as columns and to drop them.
        counts = [
            F.count(F.when(condition, 1)).alias(f"check_{index}")
            for index, condition in enumerate(conditions.values())
        ]
        return df.observe(self._observation, *counts) if counts else df

    def counts(self) -> dict[Check, int]:
        """Return the number of failing rows per check. Call only after the write has completed."""
        return (
            dict(zip(self._watched, self._observation.get.values(), strict=True))
            if self._watched
            else {}
        )


def count_failures(
    df: DataFrame,
    checks: Sequence[Check],
    parents: ParentTables,
    partition_by: Sequence[str] = (),
    tally: FailureCounter | None = None,
) -> dict[Check, int]:
    """Count the failures of each check, reusing counts that ``tally`` observed during the write to avoid a rescan.

    Uniqueness requires a separate shuffle. All other checks are counted together with ``flag_violations``,
    and distinct unaccepted values are counted only if any rows failed. Parent keys must be unique.
    """
    failures = tally.counts() if tally else {}
    if row_checks := [
        check
        for check in checks
        if not isinstance(check, Unique) and check not in failures
    ]:
        flags = flag_violations(df, row_checks, parents, partition_by)
        failures |= dict(
            zip(
                row_checks,
                flags.agg(*map(F.count_if, flags.columns)).first(),
                strict=True,
            )
        )
    for check in checks:
        if isinstance(check, Unique) or (
            isinstance(check, AcceptedValues) and failures[check]
        ):
            failures[check] = check.violations(df, parents).count()
    return failures


def flag_violations(
    df: DataFrame,
    checks: Sequence[Check],
    parents: ParentTables,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return one boolean column per check, true once for each row that violates it.

    Checks are filtered in groups to minimize rescanning a stored table: partition pruning handles checks on the
    ``partition_by`` columns, and file statistics skip row groups with no null or unaccepted values. Only
    relationship checks scan every row, and they read only their key columns.
    """
    groups = defaultdict(list)
    for check in checks:
        groups[isinstance(check, Relationship), check.column in partition_by].append(
            check
        )

    def flag_group(group: Sequence[Check]) -> DataFrame:
        joined, conditions = _build_violation_conditions(df, group, parents)
        flags = (
            conditions.get(check, F.lit(False)).alias(f"check_{index}")
            for index, check in enumerate(checks)
        )
        return joined.filter(any_of(conditions.values())).select(*flags)

    return union_all(map(flag_group, groups.values()))


def _build_violation_conditions(
    df: DataFrame, checks: Sequence[Check], parents: ParentTables
) -> tuple[DataFrame, dict[Check, Column]]:
    """Return ``df`` left-joined to the parent keys it references, and the violation condition for each check."""
    conditions = _value_violation_conditions(checks)
    for check in checks:
        match check:
            case Relationship(column, parent, key):
                key_alias = f"_found_{len(conditions)}"
                parent_keys = broadcast_if_small(
                    parents[parent].select(F.col(key).alias(key_alias))
                )
                df = df.join(parent_keys, F.col(column) == F.col(key_alias), "left")
                conditions[check] = F.isnotnull(column) & F.isnull(key_alias)
    return df, conditions


def _row_level_violation_conditions(
    checks: Sequence[Check], parents: ParentTables
) -> dict[Check, Column]:
    """Return the violation condition for each check that needs no join or shuffle."""
    conditions = _value_violation_conditions(checks)
    relationships = [check for check in checks if isinstance(check, Relationship)]
    references = {(check.parent, check.parent_key) for check in relationships}
    parent_ids = {
        (parent, key): _collect_parent_ids(parents[parent], key)
        for parent, key in references
    }
    for check in relationships:
        if ids := parent_ids[check.parent, check.parent_key]:
            # A SQL string reaches the JVM in one Py4J call, whereas ``isin`` makes several per ID.
            conditions[check] = F.expr(
                f"{quoted(check.column)} NOT IN ({', '.join(map(str, ids))})"
            )
    return conditions


def _value_violation_conditions(checks: Sequence[Check]) -> dict[Check, Column]:
    conditions: dict[Check, Column] = {}
    for check in checks:
        match check:
            case NotNull(column):
                conditions[check] = F.isnull(column)
            case AcceptedValues(column, values):
                conditions[check] = ~F.col(column).isin(*values)
    return conditions


def _collect_parent_ids(parent: DataFrame, key: str) -> list[int] | None:
    """Collect the non-null values of ``key``, or return None if there are too many or any is not an integer."""
    ids = [
        value
        for (value,) in parent.select(key)
        .filter(F.isnotnull(key))
        .take(MAX_COLLECTED_IDS + 1)
    ]
    return (
        ids
        if len(ids) <= MAX_COLLECTED_IDS
        and all(isinstance(value, int) for value in ids)
        else None
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


def _find_contract_violations(
    df: DataFrame, expected_schema: Columns
) -> list[tuple[str, str, str | None, str | None]]:
    actual_schema = dict(df.dtypes)
    violations = []
    for name in {**expected_schema, **actual_schema}:
        expected = expected_schema.get(name)
        actual = actual_schema.get(name)
        if expected != actual:
            violation = (
                "missing"
                if actual is None
                else "extra" if expected is None else "mistyped"
            )
            violations.append((name, violation, expected, actual))
    return violations
