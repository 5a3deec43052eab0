"""Current state of revised reports: latest revision per report, deletes applied.

Reports are stored once per revision. The winner of a report is the row with
the highest revision number (the integer before the first '-' of ``_rev``),
then the higher change-feed position ``seq``, then the greater ``_rev`` text.
The winner is picked with one ``max_by`` aggregate, which combines map-side,
so exact duplicate rows and older revisions are dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST_REVISION = -(2**63)


def revision_number(rev: str | Column = "_rev") -> Column:
    """Integer before the first '-' of a revision id; lowest when missing."""
    rev = F.col(rev) if isinstance(rev, str) else rev
    head = F.when(rev.contains("-"), F.substring_index(rev, "-", 1))
    return F.coalesce(head.try_cast("bigint"), F.lit(LOWEST_REVISION))


def revision_rank(id_col: str = "_id", rev_col: str = "_rev", seq_col: str = "seq") -> Column:
    """Struct that orders revisions of one report; larger wins."""
    return F.struct(
        revision_number(rev_col).alias("rev_no"), F.col(seq_col).alias("seq"), F.col(rev_col).alias("rev")
    )


def latest_revisions(df: DataFrame, id_col: str = "_id", rev_col: str = "_rev", seq_col: str = "seq") -> DataFrame:
    """One row per report: its winning revision, deletions included.

    This is the merge state: keeping deletion winners lets a later merge of
    lower revisions leave a deleted report deleted.
    """
    cols = df.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), revision_rank(id_col, rev_col, seq_col))
    return df.groupBy(id_col).agg(winner.alias("_winner")).select(*[F.col("_winner")[c].alias(c) for c in cols])


def drop_deleted_reports(state: DataFrame, deleted_col: str = "deletedDate") -> DataFrame:
    """Remove reports whose winning revision is a soft delete."""
    return state.where(F.col(deleted_col).isNull())


def current_reports(df: DataFrame, id_col: str = "_id", deleted_col: str = "deletedDate") -> DataFrame:
    """Latest revision per report, soft-deleted reports removed."""
    return drop_deleted_reports(latest_revisions(df, id_col), deleted_col)


def merge_revisions(state: DataFrame, new_rows: DataFrame, id_col: str = "_id") -> DataFrame:
    """Upsert new revisions into a merge state from ``latest_revisions``.

    The rule is commutative and idempotent, so merging batches in any order,
    or one batch twice, gives the state over the union.
    """
    return latest_revisions(state.unionByName(new_rows.select(*state.columns)), id_col)
