"""Match documents: read landing files, parse them once, validate them.

A match document is one JSON object per file (``metadata`` + ``info`` with
nested ``participants`` and ``teams``).  Files land in folders from a crawler
and are often damaged, so parsing is forgiving field by field and strict about
the document as a whole:

* the file text must be exactly one JSON value with only white space around it
  (a byte order mark or trailing text rejects it); a repeated key keeps its
  last value;
* each field is read with a type guard and stays NULL when it is missing or
  of the wrong type, so that later steps can tell a missing value from zero.

Guarding every field costs several times as much as reading the JSON.  Most
documents are as they should be, so a strict reader with a fixed schema goes
first, and only documents that surprise it are read again, field by field.

The result of :func:`parse_matches` is a typed ``matches`` DataFrame.  It is a
pure per-row projection (no shuffle), so it scales with the number of files and
is worth writing to Parquet once; every extractor reads that typed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions import json as J

# Integer counters of a participant, JSON key first, player-table column second.
COUNTERS = (
    ("kills", "kills"),
    ("deaths", "deaths"),
    ("assists", "assists"),
    ("champLevel", "champ_level"),
    ("goldEarned", "gold_earned"),
    ("goldSpent", "gold_spent"),
    ("totalMinionsKilled", "total_minions_killed"),
    ("neutralMinionsKilled", "neutral_minions_killed"),
    ("totalDamageDealtToChampions", "damage_to_champions"),
    ("damageDealtToObjectives", "damage_to_objectives"),
    ("damageDealtToTurrets", "damage_to_turrets"),
    ("turretTakedowns", "turret_takedowns"),
    ("inhibitorTakedowns", "inhibitor_takedowns"),
    ("visionScore", "vision_score"),
    ("wardsPlaced", "wards_placed"),
    ("wardsKilled", "wards_killed"),
    ("visionWardsBoughtInGame", "control_wards_placed"),
)

# Metrics of ``challenges``, JSON key first, player-table column second.  The
# last four are optional lane-advantage metrics that only some documents carry.
CHALLENGES = (
    ("damagePerMinute", "damage_per_min"),
    ("goldPerMinute", "gold_per_min"),
    ("teamDamagePercentage", "team_damage_percentage"),
    ("killParticipation", "kill_participation"),
    ("kda", "kda"),
    ("visionScorePerMinute", "vision_score_per_min"),
    ("laneMinionsFirst10Minutes", "lane_minions_first10"),
    ("jungleCsBefore10Minutes", "jungle_cs_before10"),
    ("earlyLaningPhaseGoldExpAdvantage", "early_gold_xp_adv"),
    ("laningPhaseGoldExpAdvantage", "laning_gold_xp_adv"),
    ("maxCsAdvantageOnLaneOpponent", "max_cs_adv_lane"),
    ("visionScoreAdvantageLaneOpponent", "vision_score_adv_lane"),
)

OBJECTIVES = ("baron", "champion", "dragon", "inhibitor", "riftHerald", "tower")

# Columns of a landing table: one row per file.
LANDING_COLUMNS = ("source_path", "landed_at", "payload")

_END = "~end~"


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing table stored as Parquet: ``source_path, landed_at, payload``."""
    return spark.read.parquet(path).select(*LANDING_COLUMNS)


def read_match_folder(spark: SparkSession, path: str, recursive: bool = True, json_only: bool = True) -> DataFrame:
    """Match files straight from a folder tree, one row per file.

    ``source_path`` is the file's full path, ``landed_at`` its modification
    time.  Each file is read whole, so a pretty-printed document stays one row.
    With ``json_only`` the listing already skips files not named ``.json`` in
    any case (such as half-written ``.part`` files), so they are never read.
    """
    options = {"wholetext": True, "recursiveFileLookup": recursive}
    if json_only:
        options["pathGlobFilter"] = "*.[jJ][sS][oO][nN]"
    raw = spark.read.text(path, **options)
    # The metadata path is URL-encoded; protect literal plus signs before decoding.
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    return raw.select(
        F.url_decode(encoded).alias("source_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("payload"),
    )


def is_json_file(path: Column, case_sensitive: bool = False) -> Column:
    """True when the path ends in ``.json`` (ignoring case unless asked)."""
    return path.endswith(".json") if case_sensitive else F.lower(path).endswith(".json")


def file_stem(path: Column) -> Column:
    """File name without folders and without its final extension."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def wrapped_document(payload: Column) -> Column:
    """File text parsed as the first element of an array that ends with a marker."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))


def parse_document(wrapped: Column) -> tuple[Column, Column]:
    """The document of a :func:`wrapped_document`.

    Returns ``(doc, ok)``: the parsed variant and whether the text held exactly
    one JSON value with only white space around it.  Text that closes the
    array early, or adds a second value, keeps the marker from its place.
    """
    doc = F.try_variant_get(wrapped, "$[0]", "variant")
    marked = F.try_variant_get(wrapped, "$[1]", "string") == _END
    alone = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return doc, F.coalesce(marked & alone, F.lit(False))


# Keys read from each participant besides the counters and challenges.
_PARTICIPANT_TEXT = ("puuid", "championName", "teamPosition", "individualPosition")


def _variants(keys: list[str], *nested: str) -> str:
    """Type of a struct that holds each key's value as a variant, and ``nested`` fields."""
    return f"struct<{', '.join([*[f'{key}: variant' for key in keys], *nested])}>"


def _participant_values(p: Column) -> Column:
    """The keys of a participant, looked up together in one pass, as a struct of variants.

    Common subexpressions are not shared inside higher-order functions, so
    the type check and the conversion of a field read these looked-up values
    instead of searching the participant object again.
    """
    keys = [*_PARTICIPANT_TEXT, "win", "teamId", "championId", *[key for key, _ in COUNTERS]]
    return F.try_variant_get(p, "$", _variants(keys, f"challenges: {_variants([key for key, _ in CHALLENGES])}"))


def _participant(v: Column) -> Column:
    """Typed participant from the looked-up values of :func:`_participant_values`."""
    fields = [J.json_string(v[key], "$", None).alias(key) for key in _PARTICIPANT_TEXT]
    fields += [
        J.json_bool(v["win"], "$", None).alias("win"),
        J.json_int(v["teamId"], "$", "bigint", None).alias("teamId"),
        J.json_int(v["championId"], "$", "bigint", None).alias("championId"),
    ]
    fields += [J.json_int(v[key], "$", "bigint", None).alias(key) for key, _ in COUNTERS]
    ch = v["challenges"]
    fields.append(F.struct(*[J.json_double(ch[key], "$").alias(key) for key, _ in CHALLENGES]).alias("challenges"))
    return F.struct(*fields)


def _team_values(t: Column) -> Column:
    ob = J.node(t, "$.objectives")
    objectives = []
    for name in OBJECTIVES:
        o = J.node(ob, f"$.{name}")
        parts = [J.node(o, "$.first").alias("first"), J.node(o, "$.kills").alias("kills")]
        if name == "tower":
            parts.append(J.node(o, "$.plates").alias("plates"))
        objectives.append(F.struct(*parts).alias(name))
    return F.struct(J.node(t, "$.teamId").alias("teamId"), J.node(t, "$.win").alias("win"), F.struct(*objectives).alias("objectives"))


def _team(v: Column) -> Column:
    """Typed team from the looked-up values of :func:`_team_values`."""
    objectives = []
    for name in OBJECTIVES:
        o = v["objectives"][name]
        parts = [J.json_bool(o["first"], "$", None).alias("first"), J.json_int(o["kills"], "$", "bigint", None).alias("kills")]
        if name == "tower":
            parts.append(J.json_int(o["plates"], "$", "bigint", None).alias("plates"))
        objectives.append(F.struct(*parts).alias(name))
    return F.struct(
        J.json_int(v["teamId"], "$", "bigint", None).alias("teamId"),
        J.json_bool(v["win"], "$", None).alias("win"),
        F.struct(*objectives).alias("objectives"),
    )


# What the strict reader could not read; NULL when every field had its type.
_SURPRISE = "surprise"

# Key of all that is put around a text for the strict reader.  A text can hold it only as it stands or with a tilde as \u007e.
_AROUND = "~~~~~"


def _strict_schema() -> str:
    """Schema of a document as it should be.

    The reader takes any value for a string, so strings are read as variants,
    which know their type.
    """
    participant = [f"{key}: variant" for key in _PARTICIPANT_TEXT]
    participant += ["win: boolean", *[f"{key}: bigint" for key in ("teamId", "championId", *[key for key, _ in COUNTERS])]]
    participant.append(f"challenges: struct<{', '.join(f'{key}: double' for key, _ in CHALLENGES)}>")
    kills = "first: boolean, kills: bigint"
    objectives = ", ".join(f"{name}: struct<{kills}{', plates: bigint' if name == 'tower' else ''}>" for name in OBJECTIVES)
    info = [
        "gameCreation: bigint", "gameDuration: bigint", "queueId: bigint", "gameVersion: variant", "platformId: variant",
        f"participants: array<struct<{', '.join(participant)}>>",
        f"teams: array<struct<teamId: bigint, win: boolean, objectives: struct<{objectives}>>>",
    ]
    metadata = "struct<matchId: variant, platformId: variant, participants: array<variant>>"
    document = f"struct<metadata: {metadata}, info: struct<{', '.join(info)}>, `{_AROUND}`: boolean>"
    return f"`{_AROUND}` array<{document}>, {_SURPRISE} string"


def _strict(payload: Column) -> Column:
    """File text read by the strict reader as the first element of an array that ends with a marker.

    The reader ignores what follows a value, so only the marker shows that
    the text was one value and no more.
    """
    text = F.concat(F.lit(f'{{"{_AROUND}":['), payload, F.lit(f',{{"{_AROUND}":true}}]}}'))
    options = {"columnNameOfCorruptRecord": _SURPRISE, "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    return F.from_json(text, _strict_schema(), options)


def _as_expected(read: Column, payload: Column) -> Column:
    """True when the text is one JSON value, the strict reader met no surprise and no level of the document is missing."""
    values = read[_AROUND]
    s = F.get(values, 0)
    whole = read[_SURPRISE].isNull() & (F.size(values) == 2) & F.get(values, 1)[_AROUND]
    for part in (s["metadata"], s["info"], s["info"]["participants"], s["info"]["teams"]):
        whole = whole & part.isNotNull()
    # A text with the key in it could pass for what is put around it.
    own = F.contains(payload, F.lit(_AROUND)) | F.contains(payload, F.lit("\\u007"))
    return F.coalesce(whole & ~own, F.lit(False))


def _strict_participant(p: Column) -> Column:
    fields = [J.json_string(p[key], "$", None).alias(key) for key in _PARTICIPANT_TEXT]
    fields += [p[key].alias(key) for key in ("win", "teamId", "championId", *[key for key, _ in COUNTERS])]
    # Adding zero turns -0.0 into 0.0.
    fields.append(F.struct(*[(p["challenges"][key] + F.lit(0.0)).alias(key) for key, _ in CHALLENGES]).alias("challenges"))
    return F.struct(*fields)


def _strict_team(t: Column) -> Column:
    objectives = []
    for name in OBJECTIVES:
        keys = ("first", "kills", "plates") if name == "tower" else ("first", "kills")
        objectives.append(F.struct(*[t["objectives"][name][key].alias(key) for key in keys]).alias(name))
    return F.struct(t["teamId"].alias("teamId"), t["win"].alias("win"), F.struct(*objectives).alias("objectives"))


def _reason(doc: Column, ok: Column, payload: Column, need_metadata: bool, need_participants: bool, need_teams: bool) -> Column:
    chain = F.when(payload.rlike(r"^\s*$"), "empty").when(~ok, "not_json").when(~J.is_object(doc), "not_object")
    if need_metadata:
        chain = chain.when(~J.has_key(doc, "$.metadata"), "no_metadata")
    chain = chain.when(~J.is_object(doc, "$.info"), "no_info")
    if need_participants:
        chain = chain.when(J.array_of(doc, "$.info.participants").isNull(), "no_participants")
    if need_teams:
        chain = chain.when(J.array_of(doc, "$.info.teams").isNull(), "no_teams")
    return chain


def parse_matches(files: DataFrame, keep_payload: bool = True, partitions: int | None = None) -> DataFrame:
    """Typed, validated match documents from a landing DataFrame.

    Keeps files whose path ends in ``.json`` in any case.  Output columns:

    * ``source_path``, ``landed_at``, ``file_stem``, ``exact_ext`` (the
      extension is exactly ``.json``);
    * ``reject_player``, ``reject_team``, ``reject_log``, ``reject_summary``:
      NULL when the document is usable at that level, else the first reason
      it is not (``empty``, ``not_json``, ``not_object``, ``no_metadata``,
      ``no_info``, ``no_participants``, ``no_teams``);
    * ``match_id``: ``metadata.matchId`` when it is a string, else the stem;
    * ``metadata`` and ``info``: typed structs, NULL fields where the JSON
      value was missing or of the wrong type;
    * ``payload`` when ``keep_payload``.

    ``partitions`` spreads the files over so many tasks before parsing.  Set it
    for a table written as a few large row groups, which would leave cores
    idle; by default files are parsed where they are read.
    """
    spark = files.sparkSession
    # A repeated key keeps its last value instead of failing the document.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if partitions is not None:
        files = files.repartition(partitions)
    payload = F.col("payload")
    # Generators keep later filters above the parse, so they don't repeat it.
    once = lambda value, parts: F.inline(F.transform(F.array(value), lambda v: F.struct(*[part.alias(name) for name, part in parts(v).items()])))
    staged = files.filter(is_json_file(F.col("source_path"))).select(
        "source_path", "landed_at", payload,
        once(_strict(payload), lambda read: {"_strict": F.get(read[_AROUND], 0), "_plain": _as_expected(read, payload)}),
    )
    unread = F.when(~F.col("_plain"), wrapped_document(payload))
    staged = staged.select("*", once(unread, lambda wrapped: dict(zip(("_doc", "_ok"), parse_document(wrapped)))))
    d, s = F.col("_doc"), F.col("_strict")
    ok_c, plain = F.col("_ok"), F.col("_plain")
    info = F.struct(
        J.json_int(d, "$.info.gameCreation", "bigint", None).alias("gameCreation"),
        J.json_int(d, "$.info.gameDuration", "bigint", None).alias("gameDuration"),
        J.json_int(d, "$.info.queueId", "bigint", None).alias("queueId"),
        J.json_string(d, "$.info.gameVersion", None).alias("gameVersion"),
        J.json_string(d, "$.info.platformId", None).alias("platformId"),
        F.transform(F.transform(J.array_of(d, "$.info.participants"), _participant_values), _participant).alias("participants"),
        F.transform(F.transform(J.array_of(d, "$.info.teams"), _team_values), _team).alias("teams"),
    )
    strict_info = F.struct(
        *[s["info"][key].alias(key) for key in ("gameCreation", "gameDuration", "queueId")],
        *[J.json_string(s["info"][key], "$", None).alias(key) for key in ("gameVersion", "platformId")],
        F.transform(s["info"]["participants"], _strict_participant).alias("participants"),
        F.transform(s["info"]["teams"], _strict_team).alias("teams"),
    )
    text = lambda x: J.json_string(x, "$", None)
    metadata = F.struct(
        J.json_string(d, "$.metadata.matchId", None).alias("matchId"),
        J.json_string(d, "$.metadata.platformId", None).alias("platformId"),
        F.transform(J.array_of(d, "$.metadata.participants"), text).alias("participants"),
    )
    strict_metadata = F.struct(
        *[text(s["metadata"][key]).alias(key) for key in ("matchId", "platformId")],
        F.transform(s["metadata"]["participants"], text).alias("participants"),
    )
    reason = lambda *needs: F.when(~plain, _reason(d, ok_c, payload, *needs))
    match_id = F.when(plain, text(s["metadata"]["matchId"])).otherwise(J.json_string(d, "$.metadata.matchId", None))
    stem = file_stem(F.col("source_path"))
    cols = [
        "source_path",
        "landed_at",
        stem.alias("file_stem"),
        F.col("source_path").endswith(".json").alias("exact_ext"),
        reason(True, True, False).alias("reject_player"),
        reason(True, True, True).alias("reject_team"),
        reason(False, True, False).alias("reject_log"),
        reason(False, False, False).alias("reject_summary"),
        F.coalesce(match_id, stem).alias("match_id"),
        F.when(plain, strict_metadata).when(J.is_object(d, "$.metadata"), metadata).alias("metadata"),
        F.when(plain, strict_info).when(J.is_object(d, "$.info"), info).alias("info"),
    ]
    if keep_payload:
        cols.append("payload")
    return staged.select(*cols)


def player_level(matches: DataFrame) -> DataFrame:
    """Documents that player-level extraction accepts."""
    return matches.filter(F.col("reject_player").isNull())


def team_level(matches: DataFrame) -> DataFrame:
    """Documents that team-level extraction accepts."""
    return matches.filter(F.col("reject_team").isNull())


def log_level(matches: DataFrame) -> DataFrame:
    """Documents the per-player log accepts: exact ``.json``, no metadata needed."""
    return matches.filter(F.col("exact_ext") & F.col("reject_log").isNull())


def summary_level(matches: DataFrame) -> DataFrame:
    """Documents the raw summaries accept: exact ``.json`` and an ``info`` object."""
    return matches.filter(F.col("exact_ext") & F.col("reject_summary").isNull())


def rejects(matches: DataFrame) -> DataFrame:
    """Files that player-level extraction skips, with the first failing reason."""
    return matches.filter(F.col("reject_player").isNotNull()).select(
        "source_path", F.col("reject_player").alias("reject_reason")
    )
