"""Reading match files from a folder tree, and writing the CSV log."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from lanecast.operators import extract as X
from lanecast.sources import matches
from lanecast.sources.matches import parse_matches, read_match_folder, rejects
from lanecast.sources.sinks import write_csv
from tests.test_edge_documents import clean_match


def _tree():
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    # Made-up landing folder: nested folders, odd names, a half-written copy and a broken file.
    files = {
        "archive/NA1/2026-09/NA1_1.json": json.dumps(clean_match("NA1_1"), indent=2),
        "archive/NA1/2026-09/NA1_2.JSON": json.dumps(clean_match("NA1_2")),
        "archive/NA1/2026-10/a b+c.json": json.dumps({"metadata": {}, "info": clean_match("x")["info"]}),
        "archive/NA1/2026-10/NA1_3.json.part": json.dumps(clean_match("NA1_3"))[:200],
        "backfill/NA1/2026-09/NA1_1 (1).json": json.dumps(clean_match("NA1_1")),
        "archive/EU1/2026-11/broken.json": "{\"metadata\": ",
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return root


def test_folder_tree_is_read_recursively_with_decoded_names(spark):
    root = _tree()
    assert read_match_folder(spark, root, json_only=False).count() == 6
    files = read_match_folder(spark, root)
    assert files.count() == 5
    m = parse_matches(files).cache()
    players = X.player_match(m)
    ids = sorted({r["match_id"] for r in players.collect()})
    # The decoded file name gives the id of the document without matchId.
    assert ids == ["NA1_1", "NA1_2", "a b+c"]
    assert players.filter("match_id = 'NA1_1'").count() == 20
    bad = {os.path.relpath(r["source_path"].removeprefix("file:"), root): r["reject_reason"] for r in rejects(m).collect()}
    assert bad == {"archive/EU1/2026-11/broken.json": "not_json"}


def test_match_log_round_trips_through_csv(spark):
    m = parse_matches(read_match_folder(spark, _tree()))
    log = X.player_match_log(m, "p1000")
    out = tempfile.mkdtemp(prefix="log-", dir="/tmp") + "/log"
    write_csv(log, out)
    back = spark.read.option("header", True).schema(log.schema).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in log.collect())
    assert len(back.collect()) == 3  # NA1_1 twice (two folders) and the id-less copy; .JSON is skipped


def test_participant_keys_are_looked_up_in_one_pass(spark):
    assert str(matches._participant_values(F.col("p"))).count("variant_get") == 1
