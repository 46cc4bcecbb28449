"""Flatten parsed match documents into the player and team fact tables.

Both extractors are per-document projections with an explode: no shuffle, so
they run at scan speed and scale with the number of files.  Defaults follow
one rule: a value that is missing or of the wrong type becomes 0, '' or false,
except for rates and challenge metrics, which stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.constants import ROLES
from lanecast.functions.scalars import ascii_upper, fit_int, per_min, player_role, team_side, win_flag
from lanecast.sources.matches import CHALLENGES, COUNTERS, log_level, player_level, team_level

PLAYER_COLUMNS = (
    "match_id", "game_creation", "game_duration", "queue_id", "game_version", "team_id", "puuid",
    "champion_id", "champion_name", "role", "win",
    *[c for _, c in COUNTERS[:8]], "total_cs", *[c for _, c in COUNTERS[8:]],
    *[c for _, c in CHALLENGES[:8]],
)

TEAM_COLUMNS = (
    "match_id", "platform_id", "queue_id", "game_version", "game_creation", "game_duration",
    "team_id", "team_side", "team_win",
    *[f"{r.lower()}_champion_id" for r in ROLES],
    "team_kills", "team_deaths", "team_assists", "team_gold_earned", "team_damage_to_champions",
    "team_vision_score", "team_cs_total",
    "team_gold_per_min", "team_damage_per_min", "team_vision_score_per_min", "team_cs_per_min",
    "team_towers_destroyed", "team_inhibitors_destroyed", "team_dragons", "team_barons", "team_heralds",
    "team_plates", "first_blood", "first_tower", "first_inhibitor", "first_baron", "first_dragon", "first_herald",
)


def _header() -> list[Column]:
    info = F.col("info")
    return [
        F.col("match_id"),
        F.coalesce(info["gameCreation"], F.lit(0).cast("bigint")).alias("game_creation"),
        fit_int(info["gameDuration"]).alias("game_duration"),
        fit_int(info["queueId"]).alias("queue_id"),
        F.coalesce(info["gameVersion"], F.lit("")).alias("game_version"),
    ]


def player_match(matches: DataFrame, with_position: bool = False, with_lane_metrics: bool = False) -> DataFrame:
    """One row per participant of every document that player level accepts.

    No queue filter and no de-duplication: a match stored twice gives its rows
    twice.  With ``with_position`` the rows also carry ``source_path`` and
    ``participant_pos`` (0-based array position), which order "first" rules.
    With ``with_lane_metrics`` they carry the four optional lane-advantage
    challenge metrics as well.
    """
    docs = player_level(matches)
    # posexplode_outer + a NOT NULL filter keeps the array expression evaluated once.
    rows = docs.select(
        "source_path", "match_id", "info", F.posexplode_outer("info.participants").alias("participant_pos", "p")
    ).filter(F.col("participant_pos").isNotNull())
    p = F.col("p")
    counters = {col: fit_int(p[key]) for key, col in COUNTERS}
    cs = fit_int(counters["total_minions_killed"].cast("bigint") + counters["neutral_minions_killed"].cast("bigint"))
    out = [
        *_header(),
        fit_int(p["teamId"]).alias("team_id"),
        F.coalesce(p["puuid"], F.lit("")).alias("puuid"),
        fit_int(p["championId"]).alias("champion_id"),
        F.coalesce(p["championName"], F.lit("")).alias("champion_name"),
        player_role(p["teamPosition"], p["individualPosition"]).alias("role"),
        F.coalesce(p["win"], F.lit(False)).alias("win"),
    ]
    for _, col in COUNTERS[:8]:
        out.append(counters[col].alias(col))
    out.append(cs.alias("total_cs"))
    for _, col in COUNTERS[8:]:
        out.append(counters[col].alias(col))
    out += [p["challenges"][key].alias(col) for key, col in CHALLENGES[:8]]
    if with_position:
        out += [F.col("source_path"), F.col("participant_pos").cast("int").alias("participant_pos")]
    if with_lane_metrics:
        out += [p["challenges"][key].alias(col) for key, col in CHALLENGES[8:]]
    return rows.select(*out)


def _sum_members(members: Column, field: str, sql_type: str) -> Column:
    total = F.aggregate(members, F.lit(0).cast("bigint"), lambda acc, p: acc + fit_int(p[field]).cast("bigint"))
    return fit_int(total, sql_type)


def team_match(matches: DataFrame) -> DataFrame:
    """One row per team with an integer ``teamId`` in documents team level accepts.

    Members are the participants with the same ``teamId``.  The draft takes the
    first member (array order) whose ``teamPosition`` equals the role ignoring
    ASCII case; totals sum defaulted member values; rates divide by minutes.
    """
    docs = team_level(matches)
    teams = docs.select(
        "match_id",
        F.coalesce(F.col("metadata.platformId"), F.col("info.platformId")).alias("platform_id"),
        "info",
        F.explode("info.teams").alias("t"),
    ).filter(F.col("t.teamId").isNotNull())
    t = F.col("t")
    members = F.filter(F.col("info.participants"), lambda p: p["teamId"] == t["teamId"])
    teams = teams.select("*", members.alias("members"))
    m = F.col("members")
    duration = fit_int(F.col("info.gameDuration"))
    ob = t["objectives"]

    def draft(role: str) -> Column:
        first = F.get(F.filter(m, lambda p: ascii_upper(p["teamPosition"]) == role), 0)
        return fit_int(first["championId"], "int", None)

    kills = _sum_members(m, "kills", "int")
    deaths = _sum_members(m, "deaths", "int")
    assists = _sum_members(m, "assists", "int")
    gold = _sum_members(m, "goldEarned", "bigint")
    damage = _sum_members(m, "totalDamageDealtToChampions", "bigint")
    vision = _sum_members(m, "visionScore", "bigint")
    cs_total = fit_int(
        F.aggregate(
            m,
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + fit_int(p["totalMinionsKilled"]).cast("bigint") + fit_int(p["neutralMinionsKilled"]).cast("bigint"),
        )
    )
    out = teams.select(
        "match_id",
        "platform_id",
        fit_int(F.col("info.queueId")).alias("queue_id"),
        F.coalesce(F.col("info.gameVersion"), F.lit("")).alias("game_version"),
        F.coalesce(F.col("info.gameCreation"), F.lit(0).cast("bigint")).alias("game_creation"),
        duration.alias("game_duration"),
        fit_int(t["teamId"], "smallint").alias("team_id"),
        team_side(t["teamId"]).alias("team_side"),
        win_flag(F.coalesce(t["win"], F.lit(False))).alias("team_win"),
        *[draft(r).alias(f"{r.lower()}_champion_id") for r in ROLES],
        kills.alias("team_kills"),
        deaths.alias("team_deaths"),
        assists.alias("team_assists"),
        gold.alias("team_gold_earned"),
        damage.alias("team_damage_to_champions"),
        vision.alias("team_vision_score"),
        cs_total.alias("team_cs_total"),
        per_min(gold, duration).alias("team_gold_per_min"),
        per_min(damage, duration).alias("team_damage_per_min"),
        per_min(vision, duration).alias("team_vision_score_per_min"),
        per_min(cs_total, duration).alias("team_cs_per_min"),
        fit_int(ob["tower"]["kills"]).alias("team_towers_destroyed"),
        fit_int(ob["inhibitor"]["kills"]).alias("team_inhibitors_destroyed"),
        fit_int(ob["dragon"]["kills"]).alias("team_dragons"),
        fit_int(ob["baron"]["kills"]).alias("team_barons"),
        fit_int(ob["riftHerald"]["kills"]).alias("team_heralds"),
        fit_int(ob["tower"]["plates"], "int", None).alias("team_plates"),
        ob["champion"]["first"].alias("first_blood"),
        ob["tower"]["first"].alias("first_tower"),
        ob["inhibitor"]["first"].alias("first_inhibitor"),
        ob["baron"]["first"].alias("first_baron"),
        ob["dragon"]["first"].alias("first_dragon"),
        ob["riftHerald"]["first"].alias("first_herald"),
    )
    return out


LOG_COLUMNS = (
    "match_id", "game_creation", "queue_id", "champion_name", "role", "win",
    "kills", "deaths", "assists", "cs_total", "gold_earned", "game_duration",
)


def player_match_log(matches: DataFrame, puuid: str | Column) -> DataFrame:
    """One player's match history: one row per document they played in.

    Uses the first participant whose ``puuid`` equals the given id exactly.
    The role is ``teamPosition`` only, numbers stay 64-bit, ``win`` is 1/0.
    """
    docs = log_level(matches)
    target = puuid if isinstance(puuid, Column) else F.lit(puuid)
    me = F.get(F.filter(F.col("info.participants"), lambda p: p["puuid"] == target), 0)
    rows = docs.select("match_id", "info", me.alias("me")).filter(F.col("me").isNotNull())
    me_c = F.col("me")
    zero = F.lit(0).cast("bigint")

    def n(field: str) -> Column:
        return F.coalesce(me_c[field], zero)

    return rows.select(
        "match_id",
        F.coalesce(F.col("info.gameCreation"), zero).alias("game_creation"),
        F.coalesce(F.col("info.queueId"), zero).alias("queue_id"),
        F.coalesce(me_c["championName"], F.lit("")).alias("champion_name"),
        F.coalesce(me_c["teamPosition"], F.lit("")).alias("role"),
        win_flag(F.coalesce(me_c["win"], F.lit(False))).alias("win"),
        n("kills").alias("kills"),
        n("deaths").alias("deaths"),
        n("assists").alias("assists"),
        (n("totalMinionsKilled") + n("neutralMinionsKilled")).alias("cs_total"),
        n("goldEarned").alias("gold_earned"),
        F.coalesce(F.col("info.gameDuration"), zero).alias("game_duration"),
    )
