"""As-of join: attach the latest control row in force at each row's time.

Rows and controls are put on one time line, and every row takes the running
maximum of the controls before it.  No row is compared with more than one
control, so the work grows with the number of rows and controls, however
many controls an hour has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.prefix import global_running


def asof_join(
    rows: DataFrame, controls: DataFrame, row_time: str, control_time: str, control_order: str, rows_per_bucket: int = 2_000_000
) -> DataFrame:
    """Left as-of join: every row with the control of greatest (time, order) at or before it.

    Control columns are added as they are; rows before the first control
    get nulls.  The times and ``control_order`` must be integers without
    nulls.
    """
    others = [c for c in controls.columns if c not in (control_time, control_order)]
    in_force = controls.select(
        F.col(control_time).cast("long").alias("at"), F.lit(0).alias("side"), F.struct(control_time, control_order, *others).alias("control")
    )
    asking = rows.select(F.col(row_time).cast("long").alias("at"), F.lit(1).alias("side"), F.struct(*rows.columns).alias("row"))
    line = asking.unionByName(in_force, allowMissingColumns=True)
    # Controls come first at equal times; of several, the running maximum keeps the greatest.
    latest = global_running(line, ["at", "side"], F.col("control"), "latest", how="max", rows_per_bucket=rows_per_bucket)
    return latest.where(F.col("side") == 1).select("row.*", *[F.col(f"latest.{c}").alias(c) for c in controls.columns])
