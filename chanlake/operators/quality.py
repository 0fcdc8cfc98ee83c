"""Data-quality checks over staging and the marts.

Each check returns its violating rows (or values); an empty result is a pass. The report counts
them: one row per check with its failure count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.operators.detections import IMAGE_CATEGORIES
from chanlake.operators.marts import CHANNEL_TYPES

REPORT_SCHEMA = "table_name string, column_name string, test string, failures bigint, passed boolean"


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, columns) -> DataFrame:
    """Non-null values (or value tuples) occurring more than once, with their count."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def accepted_values_violations(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-null values outside the accepted list."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).select(column).distinct()


def relationship_violations(child: DataFrame, columns, parent: DataFrame, parent_columns=None) -> DataFrame:
    """Child rows whose non-null key has no parent row (NULL in any key part is not checked)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    pcols = cols if parent_columns is None else ([parent_columns] if isinstance(parent_columns, str)
                                                 else list(parent_columns))
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)]).where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).distinct()
    return child.where(present).join(keys, cols, "left_anti")


def check_column_rules(df: DataFrame, not_null=(), accepted_values: dict | None = None,
                       predicates: dict | None = None, keep=()) -> DataFrame:
    """Rows breaking any row-level rule, with the names of every rule they break, in one scan.

    Rules: `not_null` columns ('<column>_not_null'), `accepted_values` {column: values} for non-null
    values outside the list ('<column>_accepted_values'), and `predicates` {name: violation condition}.
    `keep` names the columns to return beside `failed_rules`.
    """
    checks = [(f"{c}_not_null", F.col(c).isNull()) for c in not_null]
    checks += [(f"{c}_accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(list(v)))
               for c, v in (accepted_values or {}).items()]
    checks += [(name, cond) for name, cond in (predicates or {}).items()]
    names = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                     lambda x: x.isNotNull())
    return df.select(*keep, names.alias("failed_rules")).where(F.size("failed_rules") > 0)


def _outside_count(column: str, values) -> Column:
    """Distinct non-null values outside the accepted list, as an aggregate expression."""
    return F.count_distinct(F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(values)), F.col(column)))


def _results(df: DataFrame, table: str, checks) -> DataFrame:
    """One row per (column, test, failures) of `checks`, all from one aggregate over one scan."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                     failures.cast("long").alias("failures")) for column, test, failures in checks]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _nulls(*columns) -> list:
    return [(c, "not_null", F.count_if(F.col(c).isNull())) for c in columns]


def quality_report(staged: DataFrame, dim_channels: DataFrame, dim_dates: DataFrame, fct_messages: DataFrame,
                   fct_image_detections: DataFrame, as_of) -> DataFrame:
    """The warehouse's 26 checks, one row each: table, column, test, failures and passed.

    Not-null, accepted-value and row-predicate checks of one table share a single aggregate over one
    scan; unique checks count the distinct repeated values and relationship checks the orphan child rows.
    """
    rows = F.count(F.lit(1))
    parts = [
        _results(staged, "staged_messages", _nulls("message_id", "channel_name", "message_date") + [
            ("message_date", "no_future_dates", F.count_if(F.col("message_date") > F.lit(as_of).cast("timestamp"))),
            ("views", "negative_views", F.count_if(F.col("views") < 0))]),
        _results(dim_channels, "dim_channels", _nulls("channel_key", "channel_name", "channel_type") + [
            ("channel_type", "accepted_values", _outside_count("channel_type", CHANNEL_TYPES))]),
        _results(dim_dates, "dim_dates", _nulls("date_key", "full_date")),
        _results(fct_messages, "fct_messages", _nulls("message_id", "channel_key", "date_key", "message_date")),
        _results(fct_image_detections, "fct_image_detections",
                 _nulls("message_id", "detected_class", "confidence_score", "image_category") + [
                     ("image_category", "accepted_values", _outside_count("image_category", IMAGE_CATEGORIES))]),
    ]
    for df, table, columns in ((dim_channels, "dim_channels", ("channel_key", "channel_name")),
                               (dim_dates, "dim_dates", ("date_key", "full_date"))):
        parts += [_results(unique_violations(df, c), table, [(c, "unique", rows)]) for c in columns]
    for parent, column in ((dim_channels, "channel_key"), (dim_dates, "date_key")):
        orphans = relationship_violations(fct_messages, column, parent)
        parts.append(_results(orphans, "fct_messages", [(column, "relationships", rows)]))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def _as_text(cols) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def unique_violation_values(checks) -> DataFrame:
    """Repeated values of several unique checks: (check_name, value as text, occurrences).

    `checks` is a list of (check_name, DataFrame, columns); a pair is rendered 'a|b'.
    """
    parts = []
    for name, df, cols in checks:
        cols = [cols] if isinstance(cols, str) else list(cols)
        v = unique_violations(df, cols)
        parts.append(v.select(F.lit(name).alias("check_name"), _as_text(cols).alias("value"),
                              F.col("occurrences").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def relationship_violation_values(checks) -> DataFrame:
    """Orphan foreign-key values of several checks: (check_name, value as text, child rows).

    `checks` is a list of (check_name, child, columns, parent, parent_columns).
    """
    parts = []
    for name, child, cols, parent, pcols in checks:
        cols = [cols] if isinstance(cols, str) else list(cols)
        orphans = relationship_violations(child, cols, parent, pcols)
        parts.append(orphans.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check_name"), _as_text(cols).alias("value"), F.col("rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)
