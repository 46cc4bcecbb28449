"""Scalar column rules of the match domain, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.constants import BLUE_TEAM, RED_TEAM

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def ascii_upper(s: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character as it is."""
    return F.translate(s, _LOWER, _UPPER)


def player_role(team_position: Column, individual_position: Column) -> Column:
    """Non-empty ``teamPosition``, else ``individualPosition``, else ''."""
    return F.coalesce(F.nullif(team_position, F.lit("")), individual_position, F.lit(""))


def fit_int(x: Column, sql_type: str = "int", default: int | None = 0) -> Column:
    """``x`` when it fits ``sql_type``, else ``default`` (NULL stays default too)."""
    v = F.try_cast(x, sql_type) if hasattr(F, "try_cast") else x.try_cast(sql_type)
    return v if default is None else F.coalesce(v, F.lit(default).cast(sql_type))


def per_min(total: Column, seconds: Column) -> Column:
    """``total / (seconds / 60.0)``; NULL when the duration is not positive."""
    return F.when(seconds > 0, total.cast("double") / (seconds.cast("double") / F.lit(60.0)))


def cs_per_min(cs: Column, seconds: Column) -> Column:
    """``cs * 60.0 / seconds``; NULL when the duration is not positive."""
    return F.when(seconds > 0, cs.cast("double") * F.lit(60.0) / seconds.cast("double"))


def team_side(team_id: Column) -> Column:
    """'blue' for team 100, 'red' for anything else."""
    return F.when(team_id == BLUE_TEAM, F.lit("blue")).otherwise(F.lit("red"))


def side_blue(side: Column) -> Column:
    """1.0 for the blue side, 0.0 otherwise (NULL included)."""
    return F.when(side == "blue", F.lit(1.0)).otherwise(F.lit(0.0))


def opposite_team(team_id: Column) -> Column:
    """200 for team 100, 100 for anything else."""
    return F.when(team_id == BLUE_TEAM, F.lit(RED_TEAM)).otherwise(F.lit(BLUE_TEAM))


def kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """``(kills + assists) / deaths`` in doubles, dividing by 1 when deaths is 0."""
    return (kills + assists).cast("double") / F.when(deaths == 0, F.lit(1.0)).otherwise(deaths.cast("double"))


def win_flag(b: Column, sql_type: str = "int") -> Column:
    """Boolean win as 1/0 of ``sql_type``."""
    return F.when(b, F.lit(1)).otherwise(F.lit(0)).cast(sql_type)


# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def format_millis(ms: Column) -> Column:
    """Epoch milliseconds as RFC 3339 text in UTC, e.g. ``2026-06-01T10:00:00+00:00``.

    Whole seconds carry no fraction, other values three digits.  Values outside
    years 1 to 9999 come back as the plain number.  The wall clock is computed
    as a zone-less timestamp, so the session time zone does not matter.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    wall = F.timestamp_add("MILLISECOND", ms, epoch)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    body = F.when(F.pmod(ms, F.lit(1000)) == 0, whole).otherwise(F.concat(whole, F.date_format(wall, ".SSS")))
    in_range = ms.between(_MIN_MS, _MAX_MS)
    return F.when(in_range, F.concat(body, F.lit("+00:00"))).otherwise(ms.cast("string"))


def option_set(text: Column) -> Column:
    """A comma list as a distinct array of trimmed, upper-cased, non-blank items."""
    items = F.transform(F.split(text, ","), lambda s: F.upper(F.trim(s)))
    return F.array_distinct(F.filter(items, lambda s: s != ""))
