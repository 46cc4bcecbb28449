"""Player ratings from match results alone.

Each player has a strength, a team is as strong as its players together, and
the stronger team wins with the odds exp(difference).  The strengths sought
make the results seen most likely, less half their sum of squares; this
penalty makes them unique and keeps players with few games near the middle.

There is one unknown per player, so strengths stay distributed and never come
to the driver.  Newton's method solves for them.  Its linear systems are solved
by conjugate gradients, whose steps need only sums per match and per player; a
handful of totals steers them.

Matches and players are dealt into blocks that stay where they are.  A block
of matches lists its players once, in the order of their blocks, so a pass over
the matches moves bare numbers without keys: one for each player of a block of
matches, there and back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lanecast.constants import BLUE_TEAM, RED_TEAM
from lanecast.operators.profiles import ranked_only
from lanecast.session import ensure_checkpoint_dir
from lanecast.sources.sinks import written

MIDDLE = 1500.0
POINTS = 400 / math.log(10)  # a lead of 400 points means odds of ten to one
BLOCK_ROWS = 500_000  # appearances in a block of matches, on average
PLACE_BITS = 32  # a player is known by block and, in the lower bits, place in it


def decided_matches(teams: DataFrame) -> DataFrame:
    """``(match_id, winner)`` of ranked matches with exactly the two teams, one of which won."""
    per_match = ranked_only(teams).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("team_id") == BLUE_TEAM).alias("blue"),
        F.count_if(F.col("team_id") == RED_TEAM).alias("red"),
        F.count_if(F.col("team_win") == 1).alias("won"),
        F.max(F.when(F.col("team_win") == 1, F.col("team_id"))).alias("winner"),
    )
    return per_match.filter("n = 2 and blue = 1 and red = 1 and won = 1").select("match_id", F.col("winner").cast("int").alias("winner"))


def appearances(players: DataFrame, teams: DataFrame) -> DataFrame:
    """``(match_id, puuid, side)`` of decided matches: 1 for winners, -1 for losers, 0 for a player on both teams."""
    rows = players.filter((F.col("puuid") != "") & F.col("team_id").isin(BLUE_TEAM, RED_TEAM)).select("match_id", "puuid", "team_id").distinct()
    side = F.when(F.col("team_id") == F.col("winner"), 1).otherwise(-1)
    return rows.join(decided_matches(teams), "match_id").groupBy("match_id", "puuid").agg(F.sum(side).alias("side"))


def player_ratings(
    players: DataFrame, teams: DataFrame, tolerance: float = 1e-7, max_steps: int = 2000, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(puuid, games, rating)`` of everyone in a decided ranked match.

    ``players`` and ``teams`` are the player and team tables with each match
    stored once.  The search ends when no strength can be further than
    ``tolerance`` from the optimum; it is an error if ``max_steps`` passes
    over the matches don't get there.  A task holds about ``block_rows``
    appearances at a time.
    """
    spark = players.sparkSession
    ensure_checkpoint_dir(spark)
    seen = written(appearances(players, teams), "appearances")
    blocks = math.ceil(seen.count() / block_rows)
    if not blocks:
        return seen.select("puuid", F.lit(0).cast("long").alias("games"), F.lit(MIDDLE).alias("rating"))
    block_of = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks))
    place = F.row_number().over(Window.partitionBy("block").orderBy("puuid")) - 1
    known = seen.groupBy("puuid").agg(F.count(F.lit(1)).alias("games")).withColumn("block", block_of("puuid"))
    known = written(known.select("puuid", "games", (F.shiftleft("block", PLACE_BITS) + place).alias("player")), "players")
    # Players on both teams of a match cancel out.
    sides = seen.filter("side <> 0").join(known, "puuid").select(block_of("match_id").alias("block"), "match_id", "player", "side")
    arrays = "block long, match binary, who binary, side binary, roster binary"
    packed = written(sides.groupBy("block").applyInArrow(_packed, arrays), "match_blocks")

    matches = packed.rdd.map(_unpacked).partitionBy(blocks).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = known.groupBy(F.shiftright("player", PLACE_BITS)).count().rdd.map(lambda row: (row[0], {"n": row[1]}))
    routes = matches.flatMap(lambda item: _to_homes(*item, item[1]["places"]))
    state = _kept(_met(sizes.partitionBy(blocks), routes, _at_rest, blocks))

    last, passes, earlier = math.inf, 0, matches.context.emptyRDD()
    while True:
        # How surprising each result is at the present strengths, and how fast that changes.
        judged = _kept(_met(matches, _sent(state, "strength"), _judge, blocks))
        slope = _kept(_met(state, judged.flatMap(_pulls), _slope, blocks))
        slope.checkpoint()
        passes += 1
        error = math.sqrt(_total(slope, lambda s: [s["residual"] @ s["residual"]])[0])
        state.unpersist()
        earlier.unpersist()
        earlier = slope
        # The penalty alone bends the objective by 1, so the optimum is no further away than the slope is steep.
        if error <= tolerance:
            break
        if passes > max_steps:
            raise RuntimeError(f"strengths may still be off by {error:g} after {passes} passes over the matches")
        if error > last:
            # Too long a step: go back half of it.
            state = _kept(slope.mapValues(lambda s: s | {"strength": s["strength"] - s["step"] / 2, "step": s["step"] / 2}))
        else:
            last = error
            step, used = _newton_step(judged, slope, min(0.1, math.sqrt(error)) / 10, max_steps, blocks)
            passes += used
            state = _kept(step.mapValues(lambda s: s | {"strength": s["strength"] + s["change"], "step": s["change"]}))
        judged.unpersist()
    rows = slope.flatMap(lambda item: zip(((item[0] << PLACE_BITS) + np.arange(item[1]["n"])).tolist(), item[1]["strength"].tolist()))
    strengths = written(spark.createDataFrame(rows, "player long, strength double", verifySchema=False), "strengths")
    for blocked in (matches, judged, slope):
        blocked.unpersist()
    return known.join(strengths, "player").select("puuid", "games", (MIDDLE + POINTS * F.col("strength")).alias("rating"))


def _newton_step(judged: RDD, slope: RDD, accuracy: float, max_steps: int, blocks: int) -> tuple[RDD, int]:
    """Blocks of players with the ``change`` that would flatten the slope, and the number of passes taken.

    Conjugate gradients, scaled by each player's own curvature.  Blocks
    exchange single-precision numbers here: a step only has to point the right
    way, and the slope behind it is worked out in double precision.
    """
    state = slope.mapValues(lambda s: s | {"change": np.zeros(s["n"]), "direction": s["residual"] / s["curvature"]})
    size = first = _total(slope, lambda s: [s["residual"] @ (s["residual"] / s["curvature"])])[0]
    held = None
    for used in range(1, max_steps + 1):
        bent = _kept(_met(state, _met(judged, _sent(state, "direction", "f4"), _ahead, blocks).flatMap(_bends), _bend, blocks))
        along, cross, square = _total(bent, lambda s: [
            s["direction"] @ s["bend"], s["residual"] / s["curvature"] @ s["bend"], s["bend"] / s["curvature"] @ s["bend"]
        ])
        if held:
            held.unpersist()
        held = bent
        length = size / along
        following = max(0.0, size - 2 * length * cross + length**2 * square)
        state = bent.mapValues(_step_along(length, following / size))
        if following <= accuracy**2 * first:
            break
        size = following
    return state, used


def _step_along(length: float, share: float) -> Callable[[dict], dict]:
    def step(s: dict) -> dict:
        residual = s["residual"] - length * s["bend"]
        return s | {
            "change": s["change"] + length * s["direction"], "residual": residual,
            "direction": residual / s["curvature"] + share * s["direction"],
        }
    return step


# Blocks: a block is a dict of arrays, and a part is the number of the block that sent it with an array.

def _kept(blocked: RDD) -> RDD:
    return blocked.persist(StorageLevel.MEMORY_AND_DISK)


def _met(blocked: RDD, parts: RDD, work: Callable[[dict, list], dict], blocks: int) -> RDD:
    """Each block with what ``work`` adds to it from the parts sent to it, in order of their senders.

    Only the parts move.  Blocks are numbered from 0 and there are as many
    partitions, so each has one to itself.
    """
    def run(records):
        block, arrived = None, []
        for number, value in records:
            if isinstance(value, dict):
                block = number, value
            else:
                arrived.append(value)
        if block:
            yield block[0], block[1] | work(block[1], sorted(arrived, key=itemgetter(0)))
    return blocked.union(parts.partitionBy(blocks)).mapPartitions(run, preservesPartitioning=True)


def _total(blocked: RDD, measure: Callable[[dict], list]) -> list[float]:
    return blocked.map(lambda item: np.array(measure(item[1]))).reduce(np.add).tolist()


def _packed(key: tuple, rows: pa.Table) -> pa.Table:
    """The appearances of one block of matches as one row of arrays; its players are listed once, in order."""
    match = rows["match_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    roster, who = np.unique(rows["player"].to_numpy(), return_inverse=True)
    arrays = {"match": match.astype("i4"), "who": who.astype("i4"), "side": rows["side"].to_numpy().astype("i1"), "roster": roster}
    return pa.table({"block": [key[0].as_py()], **{name: pa.array([a.tobytes()], pa.binary()) for name, a in arrays.items()}})


def _unpacked(row: Row) -> tuple[int, dict]:
    roster = np.frombuffer(row.roster, "i8")
    homes, starts = np.unique(roster >> PLACE_BITS, return_index=True)
    places = np.split((roster & ((1 << PLACE_BITS) - 1)).astype("u4"), starts[1:])
    arrays = {name: np.frombuffer(row[name], kind) for name, kind in (("match", "i4"), ("who", "i4"), ("side", "i1"))}
    return row.block, arrays | {"homes": homes.tolist(), "starts": starts, "places": places}


def _to_homes(number: int, games: dict, arrays: list[np.ndarray]) -> Iterator[tuple]:
    return ((home, (number, array)) for home, array in zip(games["homes"], arrays, strict=True))


def _sums(number: int, games: dict, *values: np.ndarray, kind: str = "f8") -> Iterator[tuple]:
    """For each player of a block of matches, the sums of their appearances' values."""
    sums = np.stack([np.bincount(games["who"], value) for value in values]).astype(kind)
    return _to_homes(number, games, np.split(sums, games["starts"][1:], axis=1))


def _sent(players: RDD, name: str, kind: str = "f8") -> RDD:
    """To each block of matches, the values of its players."""
    return players.flatMap(lambda item: [(block, (item[0], item[1][name][places].astype(kind))) for block, places in item[1]["routes"].items()])


def _received(players: dict, parts: list, kinds: int) -> np.ndarray:
    """The ``kinds`` of sums that blocks of matches sent, added up per player."""
    total = np.zeros((kinds, players["n"]))
    for block, sums in parts:
        total[:, players["routes"][block]] += sums
    return total


def _lead(games: dict, parts: list) -> np.ndarray:
    """How far each match's winners are ahead in the values sent."""
    return np.bincount(games["match"], games["side"] * np.concatenate([values for _, values in parts])[games["who"]])


def _at_rest(players: dict, parts: list) -> dict:
    return {"routes": dict(parts), "strength": np.zeros(players["n"]), "step": np.zeros(players["n"])}


def _judge(games: dict, parts: list) -> dict:
    surprise = 1 / (1 + np.exp(_lead(games, parts)))
    return {"surprise": surprise, "weight": surprise * (1 - surprise)}


def _pulls(item: tuple) -> Iterator[tuple]:
    number, games = item
    return _sums(number, games, games["side"] * games["surprise"][games["match"]], games["weight"][games["match"]])


def _slope(players: dict, parts: list) -> dict:
    pull, weight = _received(players, parts, 2)
    return {"residual": pull - players["strength"], "curvature": 1 + weight}


def _ahead(games: dict, parts: list) -> dict:
    return {"lead": _lead(games, parts)}


def _bends(item: tuple) -> Iterator[tuple]:
    number, games = item
    return _sums(number, games, games["side"] * (games["weight"] * games["lead"])[games["match"]], kind="f4")


def _bend(players: dict, parts: list) -> dict:
    return {"bend": players["direction"] + _received(players, parts, 1)[0]}
