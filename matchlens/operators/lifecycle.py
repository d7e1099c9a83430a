"""Spawn and death records from a replay's entity update stream.

Per (segment, match_id, entity_index), records are read in ``seq`` order
with a current life state that starts at 2 (dead). A create or delete resets
it to 2; a record whose non-null life state differs from the current one
emits ``spawn`` (0) or ``die`` (2), and state 1 (dying) is tracked without
being recorded.

The state before a record is the last non-null "state after" of the earlier
records of the same entity, or 2 right after a reset, so the whole state
machine is one window pass with ``last(..., ignorenulls=True)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY = ["segment", "match_id", "entity_index"]
DEAD = 2
ALIVE = 0


def life_transitions(updates: DataFrame) -> DataFrame:
    """Emitted (segment, match_id, seq, tick, entity_index, object, event) rows.

    ``updates`` must hold one row per (segment, match_id, seq).
    """
    resets = F.col("op").isin("create", "delete")
    state_after = F.when(F.col("life_state").isNotNull(), F.col("life_state")).when(
        resets, F.lit(DEAD)
    )
    order = Window.partitionBy(*ENTITY).orderBy("seq")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    with_state = updates.withColumn("_after", state_after).withColumn(
        "_before",
        F.when(resets, F.lit(DEAD)).otherwise(
            F.coalesce(F.last("_after", ignorenulls=True).over(earlier), F.lit(DEAD))
        ),
    )
    changed = with_state.where(
        F.col("life_state").isNotNull() & (F.col("life_state") != F.col("_before"))
    )
    events = changed.withColumn(
        "event",
        F.when(F.col("life_state") == ALIVE, F.lit("spawn")).when(
            F.col("life_state") == DEAD, F.lit("die")
        ),
    ).where(F.col("event").isNotNull())
    return events.select("segment", "match_id", "seq", "tick", "entity_index", "object", "event")
