"""Named jobs over a folder of source tables.

Each job takes a session and the folder that holds the landing and lookup
tables (``match_files``, ``seed_lines``, ``handle_lines``, ``accounts``,
``league_entries`` as Parquet) and returns its result as a DataFrame.  Jobs
share stage tables through the run's :class:`~lanecast.plans.workspace.Workspace`:
JSON is parsed once, the player and team tables are written once, and every
report reads those tables.

Defaults follow the archive's conventions: ranked means queue 420, recency is
judged as of 2027-01-01T00:00:00Z with a 90-day window, the tier gate allows
GOLD, PLATINUM and EMERALD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.operators import archive as A
from lanecast.operators import cohorts as C
from lanecast.operators import extract as X
from lanecast.operators import features as FE
from lanecast.operators import lobby as L
from lanecast.operators import models as M
from lanecast.operators import prematch as PM
from lanecast.operators import profiles as P
from lanecast.operators import ratings as R
from lanecast.operators import quality as Q
from lanecast.operators import scouting as SC
from lanecast.operators import summaries as S
from lanecast.plans.store import MatchStore, ProfileStore
from lanecast.plans.workspace import Workspace, workspace
from lanecast.sources import lines
from lanecast.sources.matches import parse_matches, rejects
from lanecast.functions.scalars import fit_int, option_set
from lanecast.sources.sinks import write_csv
from lanecast.streaming import ingest as ST

# 2027-01-01T00:00:00Z in epoch milliseconds: the as-of time for recency.
AS_OF_MS = 1_798_761_600_000
# Files landed before 2026-11-01T00:00:00Z count as ingested by an earlier run.
PREVIOUS_INGEST_BEFORE = "2026-11-01 00:00:00"
FOCUS_ROLES = ("JUNGLE", "UTILITY")
FOCUS_TEXT = " jungle, Utility,,"
# A store refreshed monthly: files landed before this time came with the previous refresh.
PREVIOUS_REFRESH_BEFORE = "2026-12-01 00:00:00"
CAPPED_ROWS = 5000
# 2026-12-01T00:00:00Z: matches from here on are forecast from the ones before.
FORECAST_FROM_MS = 1_796_083_200_000


# Stage tables ---------------------------------------------------------------

def matches(ws: Workspace) -> DataFrame:
    """Typed, validated documents of every ``.json`` landing file."""
    return ws.parsed("match_files", parse_matches)


def player_rows(ws: Workspace) -> DataFrame:
    """Player rows with their source path, array position and lane metrics."""
    return ws.table("player_rows", lambda: X.player_match(matches(ws), with_position=True, with_lane_metrics=True))


def player_table(ws: Workspace) -> DataFrame:
    """The player table: 37 columns, one row per participant."""
    return ws.table("player_match", lambda: player_rows(ws).select(*X.PLAYER_COLUMNS))


def team_table(ws: Workspace) -> DataFrame:
    """The team table: 37 columns, one row per team."""
    return ws.table("team_match", lambda: X.team_match(matches(ws)))


def archived(ws: Workspace) -> DataFrame:
    """One typed document per match id (smallest source path)."""
    if "archived" not in ws.memo:
        ws.memo["archived"] = A.distinct_matches(matches(ws))
    return ws.memo["archived"]


def archive(ws: Workspace) -> DataFrame:
    """The archive table: id, path, creation time, queue, raw payload."""
    return ws.table("archive", lambda: A.archive_table(archived(ws)))


def edges(ws: Workspace) -> DataFrame:
    """Player-match edges of the archived documents."""
    return ws.table("edges", lambda: A.participation_edges(archived(ws)))


def profiles(ws: Workspace) -> DataFrame:
    """Recent-form profiles per player and role."""
    return ws.table("player_profile", lambda: P.player_profiles(player_rows(ws)))


def outcome(ws: Workspace) -> DataFrame:
    """Ranked team rows with 28 columns."""
    return ws.table("team_outcome", lambda: P.ranked_only(team_table(ws)).select(*TEAM_OUTCOME_COLUMNS))


def lobby(ws: Workspace) -> DataFrame:
    """Lobby rows: both line-ups of each ranked team."""
    return ws.table("lobby_outcome", lambda: L.lobby_outcome(player_rows(ws), team_table(ws)))


def profiled_lobby(ws: Workspace) -> DataFrame:
    """Lobby rows with the ten slots' profiles."""
    return ws.table("lobby_outcome_profiles", lambda: L.with_profiles(lobby(ws), profiles(ws)))


def seeds(ws: Workspace) -> DataFrame:
    """Distinct seed players."""
    return ws.table("seeds", lambda: lines.seed_set(ws.source("seed_lines")))


def joint_matches(ws: Workspace) -> DataFrame:
    """Typed documents of the open archive and of the closed circuits together."""
    circuits = ws.parsed("circuit_files", parse_matches)
    return matches(ws).withColumn("origin", F.lit(0)).unionByName(circuits.withColumn("origin", F.lit(1)))


def joint_archived(ws: Workspace) -> DataFrame:
    """One typed document per match id of both, without its text."""
    if "joint_archived" not in ws.memo:
        ws.memo["joint_archived"] = A.distinct_matches(joint_matches(ws).drop("payload"), ("source_path", "origin"))
    return ws.memo["joint_archived"]


def joint_player_rows(ws: Workspace) -> DataFrame:
    """Player rows of the open archive and the closed circuits."""
    return ws.table("joint_player_rows", lambda: X.player_match(joint_matches(ws), with_position=True))


def joint_team_table(ws: Workspace) -> DataFrame:
    """Team rows of the open archive and the closed circuits."""
    return ws.table("joint_team_match", lambda: X.team_match(joint_matches(ws)))


def joint_profiled_lobby(ws: Workspace) -> DataFrame:
    """Lobby rows with profiles, over the open archive and the closed circuits."""
    players, teams = joint_player_rows(ws), joint_team_table(ws)
    return ws.table("joint_lobby_profiles", lambda: L.with_profiles(L.lobby_outcome(players, teams), P.player_profiles(players)))


def prematch(ws: Workspace) -> DataFrame:
    """Training rows whose features were known before the match, from both archives."""
    lobbies = lambda: PM.prematch_lobby(joint_player_rows(ws), joint_team_table(ws))
    return ws.table("prematch_training_set", lambda: PM.prematch_training_set(lobbies()))


def walk_archive(ws: Workspace) -> DataFrame:
    """Archive columns the cohort walk needs."""
    return archived(ws).select(
        "match_id", F.col("info.gameCreation").alias("game_creation"),
        fit_int(F.col("info.queueId"), "int", None).alias("queue_id"), "info",
    )


TEAM_OUTCOME_COLUMNS = (
    "match_id", "queue_id", "team_id", "team_side", "team_win", *FE.DRAFT_COLUMNS, "game_duration",
    *FE.POSTGAME_COLUMNS[:11], "team_towers_destroyed", "team_inhibitors_destroyed", "team_dragons",
    "team_barons", "team_heralds", "team_plates",
)


def _ws(spark: SparkSession, tables_dir: str) -> Workspace:
    return workspace(spark, tables_dir)


# Extraction and storage -------------------------------------------------------

def extract_player_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player table (and the rejected files aside) and return it."""
    ws = _ws(spark, tables_dir)
    ws.table("player_rejects", lambda: rejects(matches(ws)))
    return player_table(ws)


def extract_team_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the team table (and the files team level rejects aside) and return it."""
    ws = _ws(spark, tables_dir)
    ws.table(
        "team_rejects",
        lambda: matches(ws).filter(F.col("reject_team").isNotNull()).select("source_path", F.col("reject_team").alias("reject_reason")),
    )
    return team_table(ws)


def match_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files player-level extraction skips, with the first reason."""
    return rejects(matches(_ws(spark, tables_dir)))


def hot_seed(ws: Workspace) -> str:
    """The first seed line, comment and white space removed (one row read)."""
    first = ws.source("seed_lines").orderBy("line_id").limit(1)
    row = lines.seed_set(first, require_rows=True).first()
    return row["puuid"]


def player_match_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first seed player's match log, also written as CSV with a header."""
    ws = _ws(spark, tables_dir)
    log = ws.table("player_log", lambda: X.player_match_log(matches(ws), hot_seed(ws)))
    write_csv(log, ws.new_folder("player_log_csv"))
    return log


def archive_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match once with its raw payload, written as the archive table."""
    return archive(_ws(spark, tables_dir))


def refresh_match_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the earlier files' matches, then bring the store up to date with the later ones.

    A newly landed copy of a match replaces the stored one, together with its
    player and team rows.  Returns the store after the refresh: each match
    with its file, how the refresh changed it, and its rows in both tables.
    """
    ws = _ws(spark, tables_dir)
    if "match_store" not in ws.memo:
        store = MatchStore(spark, ws.new_folder("match_store"))
        files = ws.source("match_files")
        first = store.refresh(files.filter(F.col("landed_at") < F.lit(PREVIOUS_REFRESH_BEFORE).cast("timestamp")))
        known = store.table("copies").select("match_id", F.lit(True).alias("_known"))
        store.refresh(files)
        ws.memo["match_store"] = store, first, known
    store, first, known = ws.memo["match_store"]
    merged = store.table("copies").join(known, "match_id", "left")
    for name in ("player", "team"):
        merged = merged.join(store.table(name).groupBy("match_id").agg(F.count(F.lit(1)).alias(f"{name}_rows")), "match_id", "left")
    change = F.when(F.col("_known").isNull(), "added").when(F.col("version") > first, "replaced").otherwise("kept")
    counts = [F.coalesce(f"{name}_rows", F.lit(0)).cast("bigint").alias(f"{name}_rows") for name in ("player", "team")]
    return merged.select("match_id", "source_path", "landed_at", change.alias("change"), *counts)


def participation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges(_ws(spark, tables_dir))


def match_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return ws.table("match_table", lambda: A.match_table(archived(ws)))


def unseen_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived matches not in the set an earlier run ingested."""
    ws = _ws(spark, tables_dir)
    arch = archive(ws)
    landed = ws.source("match_files").select("source_path", "landed_at")
    earlier = arch.join(landed, "source_path").filter(
        F.col("source_path").startswith("archive/") & (F.col("landed_at") < F.lit(PREVIOUS_INGEST_BEFORE).cast("timestamp"))
    )
    return A.unseen(arch, earlier, "match_id").select("match_id", "source_path")


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion stream over the landing table to the end and return what it kept."""
    ws = _ws(spark, tables_dir)
    out = ws.new_folder("ingest")
    folder, glob = ST.landing_location(spark, ws.source_dir)
    query = ST.ingest_stream(spark, folder, f"{out}/data", f"{out}/checkpoint", AS_OF_MS, file_glob=glob)
    query.awaitTermination()
    return ST.ingested_matches(spark, f"{out}/data")


def coverage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the coverage stream to the end and return its final snapshot row."""
    ws = _ws(spark, tables_dir)
    out = ws.new_folder("coverage")
    folder, glob = ST.landing_location(spark, ws.source_dir)
    query = ST.coverage_stream(spark, folder, f"{out}/data", f"{out}/checkpoint", file_glob=glob)
    query.awaitTermination()
    snaps = ST.coverage_snapshots(spark, f"{out}/data")
    return snaps.orderBy(F.desc("batch_id")).limit(1).select(*ST.SNAPSHOT_COLUMNS)


# Players and handles -----------------------------------------------------------

def seed_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds(_ws(spark, tables_dir))


def resolve_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed handles mapped to player ids; ``resolved`` flags the ones found."""
    ws = _ws(spark, tables_dir)
    return C.resolve_handles(lines.read_handles(ws.source("handle_lines")), ws.source("accounts"))


def solo_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.solo_tiers(_ws(spark, tables_dir).source("league_entries"))


def tier_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return C.tier_gate(seeds(ws), ws.source("league_entries"))


def latest_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return C.latest_match_ids(edges(ws), seeds(ws), 20)


def matches_for_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive documents of the seeds' latest matches, stored as a table."""
    ws = _ws(spark, tables_dir)
    ids = C.latest_match_ids(edges(ws), seeds(ws), 20).select("match_id").distinct()
    fetched = archive(ws).join(ids, "match_id", "left_semi").select("match_id", "source_path", "payload")
    return ws.table("fetched_matches", lambda: fetched)


def recent_ranked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return C.recent_ranked_matches(archive(ws), AS_OF_MS).select("match_id", "game_creation")


def role_focus_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return C.role_focus(archived(ws), FOCUS_ROLES).select("match_id")


# Cohort walks -------------------------------------------------------------------

def _walk(ws: Workspace, name: str, **kwargs) -> C.Sample:
    memo = ws.memo
    if name not in memo:
        memo[name] = C.snowball(walk_archive(ws), edges(ws), seeds(ws), **kwargs)
    return memo[name]


def explore_sample(ws: Workspace) -> C.Sample:
    return _walk(ws, "explore", max_hops=3, mode="explore", max_matches_per_player=100,
                 entries=ws.source("league_entries"), as_of_ms=AS_OF_MS)


def snowball_explore(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = explore_sample(ws)
    ws.table("explore_players", lambda: sample.players)
    return ws.table("explore_matches", lambda: sample.matches)


def snowball_focus(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = _walk(ws, "focus", max_hops=3, mode="focus", max_matches_per_player=100,
                   entries=ws.source("league_entries"), as_of_ms=AS_OF_MS)
    return sample.matches


def snowball_seed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = _walk(ws, "seed-only", mode="seed-only", max_matches_per_player=100,
                   entries=ws.source("league_entries"), as_of_ms=AS_OF_MS)
    return sample.matches.select("match_id", "puuid")


def role_focus_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent ranked matches with a jungler or support, walking outwards from one named player."""
    ws = _ws(spark, tables_dir)
    named = lines.seed_line_players(ws.source("seed_lines")).orderBy("line_id").limit(1).select("puuid")
    if named.isEmpty():
        raise ValueError("the seed file names no player")
    roles = tuple(spark.range(1).select(option_set(F.lit(FOCUS_TEXT)).alias("roles")).first().roles)
    if "role-cohort" not in ws.memo:
        ws.memo["role-cohort"] = C.snowball(
            walk_archive(ws), edges(ws), named, max_hops=3, mode="explore", max_matches_per_player=100, roles=roles, tiers=None, as_of_ms=AS_OF_MS
        )
    sample = ws.memo["role-cohort"]
    ws.table("role_cohort_players", lambda: sample.players)
    return ws.table("role_cohort_matches", lambda: sample.matches)


def quick_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = _walk(ws, "quick", max_hops=3, mode="explore", max_matches_per_player=20, max_matches_total=1000,
                   tiers=None, as_of_ms=AS_OF_MS)
    return sample.matches


def reachable_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    sample = _walk(ws, "reachable", max_hops=2, mode="explore", max_matches_per_player=100, tiers=None,
                   as_of_ms=None, ranked_queue=None)
    return sample.matches


def sample_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sample_coverage(explore_sample(_ws(spark, tables_dir)))


def sample_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore_sample(_ws(spark, tables_dir)).progress


# Profiles and lobbies ------------------------------------------------------------

def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles(_ws(spark, tables_dir))


def extended_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return ws.table("extended_profile", lambda: P.extended_profiles(player_rows(ws)))


def lane_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.lane_matchups(player_rows(_ws(spark, tables_dir)))


def lane_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which champion beats which in each lane."""
    return P.lane_counters(player_rows(_ws(spark, tables_dir)))


def team_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome(_ws(spark, tables_dir))


def lobby_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lobby(_ws(spark, tables_dir))


def lobby_outcome_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiled_lobby(_ws(spark, tables_dir))


def profile_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.profile_deltas(profiled_lobby(_ws(spark, tables_dir)))


# Features and models ---------------------------------------------------------------

def team_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.team_features(outcome(_ws(spark, tables_dir)), draft_only=True)


def lobby_draft_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.lobby_draft_features(lobby(_ws(spark, tables_dir)))


def lobby_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.lobby_features(profiled_lobby(_ws(spark, tables_dir)), "full")


def training_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table of every win model, and report the size of each.

    The tables are ``train_team_draft``, ``train_team_postgame``,
    ``train_lobby_champs``, ``train_lobby_profiles`` and ``train_lobby_full``;
    ``is_test`` marks their holdout.
    """
    ws = _ws(spark, tables_dir)
    teams = P.ranked_only(joint_team_table(ws)).select(*TEAM_OUTCOME_COLUMNS)
    lobbies = joint_profiled_lobby(ws)
    sets = {"team_draft": (teams, FE.team_features(teams, True)), "team_postgame": (teams, FE.team_features(teams, False))}
    sets |= {f"lobby_{mode}": (lobbies, FE.lobby_features(lobbies, mode)) for mode in FE.LOBBY_MODES}
    report = []
    for name, (source, features) in sets.items():
        table = ws.table(f"train_{name}", lambda features=features: FE.group_split(features))
        kept, test = table.agg(F.count(F.lit(1)), F.count_if("is_test")).first()
        report.append((name, len(FE.feature_names(features)), kept, source.count() - kept, test))
    return spark.createDataFrame(report, "feature_set string, features int, rows bigint, dropped_rows bigint, test_rows bigint")


def group_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = outcome(_ws(spark, tables_dir)).select("match_id").distinct()
    return FE.group_split(ids)


def fit_tasks(spark: SparkSession) -> int:
    """Tasks that fit a model: the session's ``spark.lanecast.fitTasks``, else one for each core but at least 8.

    Set it to get the same model on clusters of different sizes.
    """
    tasks = spark.conf.get("spark.lanecast.fitTasks", None)
    return int(tasks) if tasks else max(8, spark.sparkContext.defaultParallelism)


class _Fit:
    """A fitted model with its holdout scores; ``model`` is None without training rows."""

    def __init__(self, model, names, train_rows, scored):
        self.model, self.names, self.train_rows, self.scored = model, names, train_rows, scored


def _fit(ws: Workspace, name: str, table: DataFrame, params: dict) -> _Fit:
    memo = ws.memo
    if name not in memo:
        split = ws.table(f"{name}_split", lambda: FE.group_split(table))
        names = FE.feature_names(table)
        train = split.filter(~F.col("is_test"))
        test = split.filter(F.col("is_test"))
        train_rows = train.count()
        if train_rows == 0:
            empty = test.limit(0).drop("is_test").withColumn("probability", F.lit(None).cast("double"))
            memo[name] = _Fit(None, names, 0, empty.withColumn("prediction", F.lit(None).cast("int")))
            return memo[name]
        model = M.train_gbt(train, params, features=names, partitions=fit_tasks(ws.spark))
        scored = ws.table(f"{name}_scores", lambda: M.predict_wins(model, test, features=names).drop("is_test"))
        memo[name] = _Fit(model, names, train_rows, scored)
    return memo[name]


def draft_fit(ws: Workspace) -> _Fit:
    return _fit(ws, "team_draft_model", FE.team_features(outcome(ws), True), M.TEAM_MODEL)


def postgame_fit(ws: Workspace) -> _Fit:
    return _fit(ws, "team_postgame_model", FE.team_features(outcome(ws), False), M.TEAM_MODEL)


def team_win_model_draft(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = draft_fit(_ws(spark, tables_dir))
    return M.evaluate(fit.scored, fit.train_rows)


def team_win_model_postgame(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = postgame_fit(_ws(spark, tables_dir))
    return M.evaluate(fit.scored, fit.train_rows)


def lobby_draft_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    fit = _fit(ws, "lobby_draft_model", FE.lobby_draft_features(lobby(ws)), M.LOBBY_MODEL)
    return M.evaluate(fit.scored, fit.train_rows)


def lobby_profile_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ablation set: rows, holdout accuracy and AUC, and the 25 largest importances.

    Each match is judged by the form its players had before it, so that its
    own result is no part of its features.

    A set without complete training rows (sparse histories leave few lobbies
    with all ten profiles) reports zero rows, NaN metrics and no importances.
    """
    ws = _ws(spark, tables_dir)
    lobbies = ws.table("prematch_lobby", lambda: PM.prematch_lobby(player_rows(ws), team_table(ws)))
    parts = []
    for mode in ("champs", "profiles", "full"):
        table = FE.lobby_features(lobbies, mode)
        fit = _fit(ws, f"lobby_{mode}_model", table, M.LOBBY_MODEL)
        if fit.model is None:
            tops = spark.createDataFrame([([],)], "top_importances array<struct<feature:string,importance:double>>")
        else:
            top = M.feature_importances(fit.model, fit.names, 25)
            tops = top.agg(F.collect_list(F.struct("feature", "importance")).alias("top_importances"))
        metrics = M.evaluate(fit.scored, fit.train_rows).withColumn("_k", F.lit(0))
        # Two single-row results paired on a constant key.
        parts.append(metrics.join(tops.withColumn("_k", F.lit(0)), "_k").drop("_k").select(F.lit(mode).alias("mode"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def win_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = draft_fit(_ws(spark, tables_dir))
    return fit.scored.select("match_id", "team_id", "label", "probability", "prediction")


def prematch_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for forecasts: draft, and each player's form right before the match."""
    return prematch(_ws(spark, tables_dir))


def win_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the matches from December on with a model that saw only earlier ones.

    Saves the model, and its accuracy and ROC AUC as table ``win_forecast_report``.
    """
    ws = _ws(spark, tables_dir)
    return ws.table("win_forecast", lambda: _forecast(ws)).select("match_id", "team_id", "label", "probability", "prediction")


def _forecast(ws: Workspace) -> DataFrame:
    earlier = F.col("game_creation") < FORECAST_FROM_MS
    rows = prematch(ws).drop("is_test")
    train, later, features = rows.filter(earlier), rows.filter(~earlier), list(PM.PREMATCH_FEATURES)
    seen = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    if len(seen) < 2:
        return later.limit(0).withColumns({"probability": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")})
    model = M.train_gbt(train, M.LOBBY_MODEL, features=features, partitions=fit_tasks(ws.spark))
    model.write().save(ws.new_folder("win_forecast_model"))
    scored = ws.table("win_forecast_scores", lambda: M.predict_wins(model, later, features=features))
    ws.table("win_forecast_report", lambda: M.evaluate(scored, sum(seen.values())))
    return scored


def player_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rating for every ranked player, from who won against whom."""
    ws = _ws(spark, tables_dir)
    documents = joint_archived(ws)
    return ws.table("player_ratings", lambda: R.player_ratings(X.player_match(documents), X.team_match(documents)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(draft_fit(_ws(spark, tables_dir)).scored)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = postgame_fit(_ws(spark, tables_dir))
    if fit.model is None:
        # No ranked team rows to train on: no importances.
        return spark.createDataFrame([], "feature string, importance double")
    return M.feature_importances(fit.model, fit.names)


def kills_win_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kills as a score for winning: rows, ROC AUC and the accuracy of ``kills >= 5``."""
    players = player_table(_ws(spark, tables_dir))
    auc = M.histogram_auc(players, "kills", "win").withColumn("_k", F.lit(0))
    rest = players.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(((F.col("kills") >= 5) == F.col("win")).cast("double")).alias("accuracy")
    ).withColumn("_k", F.lit(0))
    # Two single-row aggregates paired on a constant key.
    return rest.join(auc, "_k").select("rows", "auc", "accuracy")


# Coverage and quality ---------------------------------------------------------------

def lobby_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lobby_coverage(profiled_lobby(_ws(spark, tables_dir)))


def training_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.training_readiness(profiled_lobby(_ws(spark, tables_dir)))


def collection_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return Q.collection_projection(match_table(spark, tables_dir), profiles(ws), profiled_lobby(ws))


def collection_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose histories are worth fetching next, with the lobby rows that each would complete."""
    ws = _ws(spark, tables_dir)
    return Q.collection_targets(joint_profiled_lobby(ws), joint_player_rows(ws))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return Q.table_shape({"player_match": player_table(ws), "team_match": team_table(ws), "player_profile": profiles(ws)})


def profile_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique_key(profiles(_ws(spark, tables_dir)))


def profile_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_history(profiles(_ws(spark, tables_dir)), 10, 5)


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.numeric_null_counts(profiles(_ws(spark, tables_dir)))


def team_rows_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rows_per_match(team_table(_ws(spark, tables_dir)))


def team_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.team_anomalies(team_table(_ws(spark, tables_dir)))


def single_winner_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.single_winner_check(team_table(_ws(spark, tables_dir)))


def champion_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.champion_null_counts(lobby(_ws(spark, tables_dir)))


def missing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_history(profiled_lobby(_ws(spark, tables_dir)))


def ranked_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ranked_share(match_table(spark, tables_dir))


def profile_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile_depth(profiles(_ws(spark, tables_dir)))


# Summaries ------------------------------------------------------------------------------

def raw_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.raw_overview(matches(_ws(spark, tables_dir)))


def raw_queue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.raw_queue_split(matches(_ws(spark, tables_dir)))


def raw_top_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.raw_top_champions(matches(_ws(spark, tables_dir)))


def player_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.player_overview(player_table(_ws(spark, tables_dir)))


def capped_player_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = player_rows(_ws(spark, tables_dir))
    capped = S.cap_rows(rows, CAPPED_ROWS, ["match_id", "participant_pos", "source_path"])
    return S.player_overview(capped)


def approx_player_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_player_overview(player_table(_ws(spark, tables_dir)))


def queue_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.queue_distribution(player_table(_ws(spark, tables_dir)))


def side_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.side_win_rate(player_table(_ws(spark, tables_dir)))


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.role_distribution(player_table(_ws(spark, tables_dir)))


def role_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.role_stats(player_table(_ws(spark, tables_dir)))


def top_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.top_champions(player_table(_ws(spark, tables_dir)))


def team_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.team_overview(team_table(_ws(spark, tables_dir)))


def team_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.team_win_rate(team_table(_ws(spark, tables_dir)))


def patch_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champions that each game patch made stronger, weaker, more or less popular."""
    return S.patch_shifts(player_table(_ws(spark, tables_dir)))


# Players and pairs --------------------------------------------------------------------------

def duo_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who keep teaming up in ranked games, and whether they win more together than apart."""
    ws = _ws(spark, tables_dir)
    return ws.table("duo_partners", lambda: SC.duo_partners(X.player_match(joint_archived(ws))))


def scouting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier, main role and champion, and form of the players that the handle file names.

    Handles that name no account are written to table ``unknown_handles``.
    """
    ws = _ws(spark, tables_dir)
    handles = resolve_handles(spark, tables_dir)
    ws.table("unknown_handles", lambda: handles.filter(~F.col("resolved")).select("line_id", "game_name", "tag_line"))
    return ws.table("scouting_report", lambda: SC.scouting_report(handles, player_rows(ws), ws.source("league_entries")))


def cohort_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a cohort from the seed file, build its tables from those matches alone, and report how full they are.

    Writes the documents as ``cohort_matches`` and the five tables as
    ``cohort_`` and their name.
    """
    ws = _ws(spark, tables_dir)
    documents = ws.table("cohort_matches", lambda: archived(ws).join(explore_sample(ws).matches, "match_id", "left_semi"))
    rows = ws.table("cohort_player_rows", lambda: X.player_match(documents, with_position=True, with_lane_metrics=True))
    players = ws.table("cohort_extract_player_match", lambda: rows.select(*X.PLAYER_COLUMNS))
    teams = ws.table("cohort_extract_team_match", lambda: X.team_match(documents))
    profiled = ws.table("cohort_player_profiles", lambda: P.player_profiles(rows))
    outcomes = ws.table("cohort_team_outcome", lambda: P.ranked_only(teams).select(*TEAM_OUTCOME_COLUMNS))
    lobbies = ws.table("cohort_lobby_outcome_profiles", lambda: L.with_profiles(L.lobby_outcome(rows, teams), profiled))
    tables = {
        "extract_player_match": players, "extract_team_match": teams, "player_profiles": profiled,
        "team_outcome": outcomes, "lobby_outcome_profiles": lobbies,
    }
    return Q.table_fullness(tables)


def refresh_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the profiles known from the earlier files, then bring them up to date with the later ones.

    The refresh reads only newly landed files and the stored form of the
    players in them.  Returns the stored profiles and how each one changed.
    """
    ws = _ws(spark, tables_dir)
    if "profile_store" not in ws.memo:
        store = ProfileStore(spark, ws.new_folder("profile_store"))
        columns = ("source_path", "landed_at", "payload")
        files = ws.source("match_files").select(*columns).unionByName(ws.source("circuit_files").select(*columns))
        first = store.refresh(files.filter(F.col("landed_at") < F.lit(PREVIOUS_REFRESH_BEFORE).cast("timestamp")))
        known = store.profiles().select("puuid", "role", F.lit(True).alias("_known"))
        store.refresh(files)
        ws.memo["profile_store"] = store, first, known
    store, first, known = ws.memo["profile_store"]
    change = F.when(F.col("_known").isNull(), "added").when(F.col("new_games") > 0, "updated").otherwise("kept")
    merged = store.profiles(since=first).join(known, ["puuid", "role"], "left").withColumn("change", change)
    return merged.select("puuid", "role", "change", "new_games", *P.PROFILE_COLUMNS[2:])
