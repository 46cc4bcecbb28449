"""Plain-Python versions of the extractors, written straight from their rules.

They parse each payload with the standard ``json`` module, independently of
Spark's variant parser, and serve as a brute-force check on small tables.
"""

from __future__ import annotations

import json
import re

ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
COUNTERS = (
    "kills", "deaths", "assists", "champLevel", "goldEarned", "goldSpent", "totalMinionsKilled",
    "neutralMinionsKilled", "totalDamageDealtToChampions", "damageDealtToObjectives", "damageDealtToTurrets",
    "turretTakedowns", "inhibitorTakedowns", "visionScore", "wardsPlaced", "wardsKilled", "visionWardsBoughtInGame",
)
CHALLENGES = (
    "damagePerMinute", "goldPerMinute", "teamDamagePercentage", "killParticipation", "kda",
    "visionScorePerMinute", "laneMinionsFirst10Minutes", "jungleCsBefore10Minutes",
)
INT_RANGE = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}


def _no_constants(name):
    raise ValueError(name)


def parse(payload: str):
    """(document, reason) for player level; reason None when accepted."""
    if re.fullmatch(r"\s*", payload):
        return None, "empty"
    try:
        doc = json.loads(payload, parse_constant=_no_constants)
    except ValueError:
        return None, "not_json"
    if not isinstance(doc, dict):
        return doc, "not_object"
    if "metadata" not in doc:
        return doc, "no_metadata"
    if not isinstance(doc.get("info"), dict):
        return doc, "no_info"
    if not isinstance(doc["info"].get("participants"), list):
        return doc, "no_participants"
    return doc, None


def jint(v, sql_type="int", default=0):
    if type(v) is int and -INT_RANGE[sql_type] <= v < INT_RANGE[sql_type]:
        return v
    return default


def jstr(v, default=""):
    return v if isinstance(v, str) else default


def jbool(v, default=False):
    return v if isinstance(v, bool) else default


def jdouble(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def get(d, key):
    return d.get(key) if isinstance(d, dict) else None


def stem(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return re.sub(r"\.[^.]*$", "", name)


def match_id(doc, path):
    mid = get(get(doc, "metadata"), "matchId")
    return mid if isinstance(mid, str) else stem(path)


def player_rows(files):
    """files: iterable of (source_path, payload). Yields player-table tuples."""
    for path, payload in files:
        if not path.lower().endswith(".json"):
            continue
        doc, reason = parse(payload)
        if reason:
            continue
        info = doc["info"]
        mid = match_id(doc, path)
        for p in info["participants"]:
            c = {k: jint(get(p, k)) for k in COUNTERS}
            tp = get(p, "teamPosition")
            ip = get(p, "individualPosition")
            role = tp if isinstance(tp, str) and tp != "" else (ip if isinstance(ip, str) else "")
            ch = get(p, "challenges")
            cs = c["totalMinionsKilled"] + c["neutralMinionsKilled"]
            yield (
                mid, jint(get(info, "gameCreation"), "bigint"), jint(get(info, "gameDuration")),
                jint(get(info, "queueId")), jstr(get(info, "gameVersion")), jint(get(p, "teamId")),
                jstr(get(p, "puuid")), jint(get(p, "championId")), jstr(get(p, "championName")), role,
                jbool(get(p, "win")), *[c[k] for k in COUNTERS[:8]], jint(cs),
                *[c[k] for k in COUNTERS[8:]], *[jdouble(get(ch, k)) for k in CHALLENGES],
            )


def team_rows(files):
    """files: iterable of (source_path, payload). Yields team-table tuples."""
    for path, payload in files:
        if not path.lower().endswith(".json"):
            continue
        doc, reason = parse(payload)
        if reason or not isinstance(doc["info"].get("teams"), list):
            continue
        info = doc["info"]
        mid = match_id(doc, path)
        plat = get(doc["metadata"], "platformId")
        if not isinstance(plat, str):
            plat = get(info, "platformId") if isinstance(get(info, "platformId"), str) else None
        duration = jint(get(info, "gameDuration"))
        for t in info["teams"]:
            tid = get(t, "teamId")
            if type(tid) is not int:
                continue
            members = [p for p in info["participants"] if type(get(p, "teamId")) is int and get(p, "teamId") == tid]

            def total(key):
                return sum(jint(get(p, key)) for p in members)

            def draft(role):
                for p in members:
                    tp = get(p, "teamPosition")
                    if isinstance(tp, str) and tp.upper() == role and tp.isascii():
                        return jint(get(p, "championId"), "int", None)
                    if isinstance(tp, str) and re.fullmatch(role, tp, re.IGNORECASE | re.ASCII):
                        return jint(get(p, "championId"), "int", None)
                return None

            kills, deaths, assists = total("kills"), total("deaths"), total("assists")
            gold, dmg, vis = total("goldEarned"), total("totalDamageDealtToChampions"), total("visionScore")
            cs = total("totalMinionsKilled") + total("neutralMinionsKilled")

            def rate(x):
                return x / (duration / 60.0) if duration > 0 else None

            ob = get(t, "objectives")

            def kills_of(name):
                return jint(get(get(ob, name), "kills"))

            def first_of(name):
                return jbool(get(get(ob, name), "first"), None)

            yield (
                mid, plat, jint(get(info, "queueId")), jstr(get(info, "gameVersion")),
                jint(get(info, "gameCreation"), "bigint"), duration, jint(tid, "smallint"),
                "blue" if tid == 100 else "red", 1 if jbool(get(t, "win")) else 0,
                *[draft(r) for r in ROLES], kills, deaths, assists, gold, dmg, vis, cs,
                rate(gold), rate(dmg), rate(vis), rate(cs),
                kills_of("tower"), kills_of("inhibitor"), kills_of("dragon"), kills_of("baron"), kills_of("riftHerald"),
                jint(get(get(ob, "tower"), "plates"), "int", None),
                first_of("champion"), first_of("tower"), first_of("inhibitor"), first_of("baron"),
                first_of("dragon"), first_of("riftHerald"),
            )


def reject_rows(files):
    for path, payload in files:
        if not path.lower().endswith(".json"):
            continue
        _, reason = parse(payload)
        if reason:
            yield (path, reason)
