"""Column expressions of the game's domain rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIDDEN_ACCOUNT_ID = 4294967295  # account id the API reports for a hidden profile
HERO_UNIT_PREFIX = "npc_dota_hero"
ILLUSION_SUFFIX = " (illusion)"
UNKNOWN_UNIT = "UNKNOWN"
RANKED_LOBBY = 7
PUBLIC_LOBBY = 0


def is_professional(leagueid: Column | None = None) -> Column:
    """League matches: a non-null, non-zero league id. Null is not professional."""
    league = F.col("leagueid") if leagueid is None else leagueid
    return F.coalesce(league != 0, F.lit(False))


def segments_of_match(leagueid: Column | None = None, lobby_type: Column | None = None) -> Column:
    """Array of the segments a match belongs to; segments overlap.

    A league match played in a public lobby belongs to both ``professional``
    and ``public``, so this is an array to explode rather than one CASE.
    """
    lobby = F.col("lobby_type") if lobby_type is None else lobby_type
    return F.array_compact(
        F.array(
            F.when(is_professional(leagueid), F.lit("professional")),
            F.when(lobby == RANKED_LOBBY, F.lit("ranked")),
            F.when(lobby == PUBLIC_LOBBY, F.lit("public")),
        )
    )


def unit_name(name: Column, is_illusion: Column) -> Column:
    """Clean a unit name: null becomes UNKNOWN, an illusion gets a suffix."""
    return F.when(name.isNull(), F.lit(UNKNOWN_UNIT)).otherwise(
        F.concat(name, F.when(is_illusion, F.lit(ILLUSION_SUFFIX)).otherwise(F.lit("")))
    )


def is_hero_unit(name: Column) -> Column:
    """Hero units, illusions included (the illusion marker is a suffix)."""
    return name.startswith(HERO_UNIT_PREFIX)


def standing_barracks(status: Column) -> Column:
    """Barracks still standing: set bits among the lowest six bits of a status."""
    return F.bit_count(status.bitwiseAND(F.lit(63)))


def side_of_position(pos: Column) -> Column:
    """Players 0-4 in array order are Radiant, the rest Dire."""
    return F.when(pos < 5, F.lit("radiant")).otherwise(F.lit("dire"))


def won_at_position(pos: Column, radiant_win: Column | None = None) -> Column:
    """Whether the player at ``pos`` won; null when the result is unknown."""
    rw = F.col("radiant_win") if radiant_win is None else radiant_win
    return F.when(pos < 5, rw).otherwise(~rw)


def array_sum(arr: Column) -> Column:
    """Sum of an integer array in 64 bits."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
