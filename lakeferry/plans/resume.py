"""Finishing interrupted loads: decide from counts, append only the missing rows,
verify, and repeat in rounds when asked."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from lakeferry.functions.rules import bounded_writers, resume_action
from lakeferry.operators.resume import missing_rows_null_safe
from lakeferry.plans.load import materialise, truncate_reload, without_layout


@dataclass
class ResumeReport:
    table: str
    action: str
    lake_rows: int
    target_before: int
    appended: int
    target_after: int
    passed: bool
    refused: bool = False


def resume_load(
    lake_df: DataFrame,
    target,
    namespace: str,
    table: str,
    keys: str | Sequence[str],
    truncate: bool = False,
    writers: int | None = None,
) -> ResumeReport:
    """Finish a load of ``lake_df`` into ``namespace.table``.

    From lake count ``n`` and target count ``t``: NOTHING_TO_LOAD and COMPLETE write
    nothing; FULL_LOAD appends every row; RESUME appends the lake rows whose key the
    target lacks (null keys match null keys); OVERLOADED is refused unless
    ``truncate``, and an explicit ``truncate`` always reloads. The missing rows are
    materialised before the append, because the append changes the table they were
    computed from. Passes when the target count then equals ``n``."""
    lake = without_layout(lake_df)
    n = lake.count()
    t = target.count(namespace, table)
    action = resume_action(n, t)
    if truncate:
        rep = truncate_reload(lake, target, namespace, table, writers=writers)
        return ResumeReport(table, "TRUNCATE_RELOAD", n, t, n, rep.after, rep.passed)
    if action == "OVERLOADED":
        return ResumeReport(table, action, n, t, 0, t, False, refused=True)
    appended = 0
    if action == "FULL_LOAD":
        # Nothing of the target is read, so the rows can be written straight from the lake.
        target.append(lake, namespace, table, writers=bounded_writers(n) if writers is None else writers)
        appended = n
    elif action == "RESUME":
        todo = materialise(missing_rows_null_safe(lake, target.read(namespace, table), keys))
        appended = todo.count()
        if appended:
            target.append(todo, namespace, table, writers=bounded_writers(appended) if writers is None else writers)
    after = target.count(namespace, table)
    return ResumeReport(table, action, n, t, appended, after, after == n)


def resume_until_complete(
    lake_df: DataFrame,
    target,
    namespace: str,
    table: str,
    keys: str | Sequence[str],
    max_rounds: int = 3,
    writers: int | None = None,
) -> DataFrame:
    """Run resume rounds until the target count equals the lake count, a round adds
    nothing, a round is refused, or ``max_rounds`` is reached. One row per round."""
    rounds = []
    for i in range(1, max_rounds + 1):
        rep = resume_load(lake_df, target, namespace, table, keys, writers=writers)
        rounds.append({"round": i, **asdict(rep)})
        if rep.passed or rep.refused or rep.appended == 0:
            break
    schema = (
        "round int, table string, action string, lake_rows bigint, target_before bigint, appended bigint, "
        "target_after bigint, passed boolean, refused boolean"
    )
    cols = [c.split()[0] for c in schema.split(", ")]
    return lake_df.sparkSession.createDataFrame([tuple(r[c] for c in cols) for r in rounds], schema)
