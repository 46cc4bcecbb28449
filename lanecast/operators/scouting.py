"""Reports on named players and on pairs of players who team up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.constants import ROLES
from lanecast.operators.cohorts import solo_tiers
from lanecast.operators.profiles import ranked_only, valid_roles_only

# Statistics of a scouting report, by the name of their ratio.
COMPARED = {"gold_ratio": "gold_per_min", "damage_ratio": "damage_per_min", "vision_ratio": "vision_score_per_min"}


def _pairs(ones: Column, others: Column, **values: Column) -> Column:
    """Each pair of two different players, the smaller id first, with further values."""
    paired = lambda a: F.transform(F.filter(others, lambda b: b != a), lambda b: F.struct(F.least(a, b).alias("puuid_a"), F.greatest(a, b).alias("puuid_b"), *[v.alias(n) for n, v in values.items()]))
    return F.array_distinct(F.flatten(F.transform(ones, paired)))


def duo_partners(players: DataFrame, min_games: int = 5) -> DataFrame:
    """Pairs who were in one ranked team ``min_games`` times or more, and how they fare together and apart.

    ``players`` has each match once.  A team won if any of its rows did, and
    its members are its distinct players; the empty id is nobody.
    ``games_against`` counts matches with the two on different teams, and
    ``win_rate_apart`` covers the teams that had exactly one of them.

    Pairs are formed inside each match, so a very active player adds rows but
    no large group; counts are combined before the shuffle.
    """
    known = F.when(F.col("puuid") != "", F.col("puuid"))
    teams = ranked_only(players).groupBy("match_id", "team_id").agg(F.max("win").cast("int").alias("won"), F.collect_set(known).alias("members"))
    matches = teams.groupBy("match_id").agg(F.collect_list(F.struct("team_id", "won", "members")).alias("teams"))

    one, none = F.lit(1), F.lit(0)
    together = F.flatten(F.transform("teams", lambda t: _pairs(t.members, t.members, together=one, won=t.won, against=none)))
    others = lambda t: F.flatten(F.transform(F.filter("teams", lambda o: o.team_id != t.team_id), lambda o: o.members))
    against = F.array_distinct(F.flatten(F.transform("teams", lambda t: _pairs(t.members, others(t), together=none, won=none, against=one))))
    met = matches.select(F.inline(F.concat(together, against))).groupBy("puuid_a", "puuid_b").agg(
        F.sum("together").alias("games_together"), F.sum("won").alias("wins_together"), F.sum("against").alias("games_against")
    )
    pairs = met.filter(F.col("games_together") >= min_games)

    records = teams.select("won", F.explode("members").alias("puuid")).groupBy("puuid").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    for side in ("a", "b"):
        pairs = pairs.join(records.withColumnsRenamed({"puuid": f"puuid_{side}", "games": f"games_{side}", "wins": f"wins_{side}"}), f"puuid_{side}")
    games_apart = F.col("games_a") + F.col("games_b") - 2 * F.col("games_together")
    wins_apart = F.col("wins_a") + F.col("wins_b") - 2 * F.col("wins_together")
    return pairs.select(
        "puuid_a", "puuid_b", "games_together", "wins_together", "games_against",
        (F.col("wins_together") / F.col("games_together")).alias("win_rate_together"),
        (wins_apart / F.nullif(games_apart, F.lit(0))).alias("win_rate_apart"),
    )


def scouting_report(handles: DataFrame, players: DataFrame, entries: DataFrame) -> DataFrame:
    """What the players behind resolved ``handles`` play, and their form against players of their tier.

    Games are ranked ones in a known role.  The main role is the most frequent
    one and the main champion the one played most in it.  Each ratio divides
    the player's mean in the main role by that of all games in it by players
    of the same tier; players without a known tier are compared with each
    other.  A player without games has a row without these figures.
    """
    named = handles.filter("resolved").groupBy("puuid").agg(F.min(F.struct("game_name", "tag_line")).alias("account"))
    tiers = solo_tiers(entries)
    games = valid_roles_only(ranked_only(players))
    # One row per player and role before any join, so that no player's games meet in one task.
    sums = [f(c).alias(f"{name}_{c}") for c in COMPARED.values() for f, name in ((F.sum, "sum"), (F.count, "n"))]
    records = games.groupBy("puuid", "role").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"), F.max("game_creation").alias("last_played"), *sums
    ).join(tiers, "puuid", "left")
    mean = lambda c, of=lambda x: x: of(F.col(f"sum_{c}")) / F.nullif(of(F.col(f"n_{c}")), F.lit(0))
    peers = records.groupBy(F.col("tier").alias("_tier"), F.col("role").alias("main_role")).agg(*[mean(c, F.sum).alias(f"peer_{c}") for c in COMPARED.values()])

    own = records.join(named, "puuid", "left_semi")
    order = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role"))
    usual = F.min_by(F.struct("role", *[mean(c).alias(c) for c in COMPARED.values()]), F.struct(-F.col("games"), order))
    totals = own.groupBy("puuid").agg(
        F.sum("games").alias("games"), (F.sum("wins") / F.sum("games")).alias("win_rate"), F.max("last_played").alias("last_played"), usual.alias("usual")
    ).withColumn("main_role", F.col("usual.role"))
    picks = games.join(named, "puuid", "left_semi").groupBy("puuid", F.col("role").alias("main_role"), "champion_name").agg(F.count(F.lit(1)).alias("n"))
    champions = picks.groupBy("puuid", "main_role").agg(F.min_by("champion_name", F.struct(-F.col("n"), "champion_name")).alias("main_champion"))
    report = named.join(tiers, "puuid", "left").join(totals, "puuid", "left").join(champions, ["puuid", "main_role"], "left")
    # At most one row per tier and role.
    report = report.join(F.broadcast(peers), (report.main_role == peers.main_role) & report.tier.eqNullSafe(peers._tier), "left").drop(peers.main_role)
    return report.select(
        "puuid", "account.game_name", "account.tag_line", "tier", F.coalesce("games", F.lit(0).cast("bigint")).alias("games"), "win_rate", "last_played",
        "main_role", "main_champion", *[(F.col(f"usual.{c}") / F.nullif(F.col(f"peer_{c}"), F.lit(0.0))).alias(name) for name, c in COMPARED.items()],
    )
