"""Identity clusters: accounts, app devices and web browsers linked by events.

Nodes are 'account:<user id>', 'device:<install id>' and 'browser:<web id>'.
An in-app event with a player id links its account and device; a web event of
the game's bundle with a player id links its account and browser. Components
are computed per game with ``operators.components``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions import clean
from questline.functions.payload import with_payload_fields
from questline.operators.components import connected_components
from questline.plans.mobile import extract_payload_fields
from questline.plans.web import with_web_game
from questline.sources.tables import Tables


def identity_edges(inapp: DataFrame, web_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (game, account node, device or browser node) links."""
    app = (
        extract_payload_fields(inapp)
        .filter(clean.has_text(F.col("user_id")))
        .select(
            "game_code",
            F.concat(F.lit("account:"), F.col("user_id")).alias("src"),
            F.concat(F.lit("device:"), F.col("install_id")).alias("dst"),
        )
    )
    web_rows = with_payload_fields(with_web_game(web_feed, games), (), "web", top_level={"user_id": "af_fid"})
    browsers = web_rows.filter(clean.has_text(F.col("user_id"))).select(
        "game_code",
        F.concat(F.lit("account:"), F.col("user_id")).alias("src"),
        F.concat(F.lit("browser:"), F.col("af_web_id")).alias("dst"),
    )
    return app.unionByName(browsers).filter(F.col("dst").isNotNull()).distinct()


def identity_graph_components(inapp: DataFrame, web_feed: DataFrame, games: DataFrame) -> DataFrame:
    components = connected_components(identity_edges(inapp, web_feed, games), "game_code", "src", "dst")
    kind = F.substring_index(F.col("node"), ":", 1)
    node_id = F.expr("substring(node, instr(node, ':') + 1)")
    return components.select(
        "game_code", "node", kind.alias("node_kind"), node_id.alias("node_id"), "component", "component_size"
    )


def identity_graph_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return identity_graph_components(t.inapp_events, t.web_events, t.games)
