"""Per-key running aggregates that produce one result per record, in arrival order.

Each operator adds columns to a DataFrame. With ``state``, it treats the input as a micro-batch and
resumes from earlier batches, matching the results of a single batch run. Null keys form their own
group and null values are ignored. Totals are exact in 64 bits, and overflow fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import Addend
from tidemill.plans.scan import Fold, count, max_fold, least, scan, total
from tidemill.streaming.state import State


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    state: State | None = None,
) -> DataFrame:
    """Add ``running_total``: the sum of the key's values up to and including this row."""
    return scan(rows, keys, order, {"running_total": _sum(rows, value)}, state=state)


def prior_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    state: State | None = None,
) -> DataFrame:
    """Add ``prior_total``: the sum of the key's values before this row, or 0 for its first row."""
    return scan(
        rows, keys, order, {"prior_total": _sum(rows, value).before()}, state=state
    )


def running_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    initial: int | None = None,
    state: State | None = None,
) -> DataFrame:
    """Add ``least_so_far``: the key's running minimum, seeded with ``initial`` if provided."""
    return scan(
        rows, keys, order, {"least_so_far": _min_fold(value, initial)}, state=state
    )


def running_min_and_prior_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    initial: int | None = None,
    state: State | None = None,
) -> DataFrame:
    """Compute :func:`running_min` and :func:`prior_total` with one shuffle and shared state."""
    folds = {
        "least_so_far": _min_fold(value, initial),
        "prior_total": _sum(rows, value).before(),
    }
    return scan(rows, keys, order, folds, state=state)


def build_opening_state(
    totals: DataFrame, keys: Sequence[str], opening_col: str
) -> DataFrame:
    """Build the initial state for :func:`running_total_since_opening` from known totals."""
    amount = F.col(opening_col)
    return totals.select(
        *keys, amount.alias("opening_total"), amount.alias("running_total")
    )


def running_total_since_opening(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, state: State
) -> DataFrame:
    """Compute :func:`running_total` on a stream initialized with :func:`build_opening_state`.

    Also adds ``opening_total``: the key's opening balance, or 0 if it had none.
    """
    folds = {"opening_total": total(F.lit(0)), "running_total": _sum(rows, value)}
    return scan(rows, keys, order, folds, state=state)


def lowest_balance(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    state: State | None = None,
) -> DataFrame:
    """Add the key's balance before and after each row, and the running minimum of the latter.

    The columns are ``prior_total``, ``running_total``, ``lowest_total`` and ``lowest_<order>``,
    which identifies the first row to reach that minimum.
    """
    balance_folds = {
        "prior_total": _sum(rows, value).before(),
        "running_total": _sum(rows, value),
    }
    min_balance_folds = {"_low": least(F.struct("running_total", order))}
    min_balance_cols = {
        "lowest_total": Addend.of(rows, value).narrow(F.col("_low.running_total")),
        f"lowest_{order}": F.col("_low")[order],
    }
    return (
        scan(rows, keys, [order], balance_folds, min_balance_folds, state=state)
        .withColumns(min_balance_cols)
        .drop("_low")
    )


def first_to_reach(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    targets: Sequence[int],
    state: State | None = None,
) -> DataFrame:
    """The row at which a key's running total first reaches a ``target``, once per key and target.

    Also gives that ``running_total`` and ``n``, the key's number of rows so far.
    """
    total_folds = {"running_total": _sum(rows, value), "n": count()}
    prior_max_folds = {"_peak": max_fold(F.col("running_total")).before()}
    return (
        scan(rows, keys, order, total_folds, prior_max_folds, state=state)
        .withColumn(
            "target", F.explode(F.lit(sorted(set(targets))).cast("array<bigint>"))
        )
        .filter("running_total >= target AND (_peak IS NULL OR _peak < target)")
        .drop("_peak")
    )


def _sum(rows: DataFrame, value: str) -> Fold:
    addend = Addend.of(rows, value)
    zero = F.lit(0)
    return total(F.coalesce(addend.value, zero)).then(
        lambda acc: F.coalesce(addend.narrow(acc), zero)
    )


def _min_fold(value: str, initial: int | None) -> Fold:
    return least(F.col(value) if initial is None else F.least(value, F.lit(initial)))
