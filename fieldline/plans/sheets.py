"""Typed team sheets: per-sheet statistics, a current-state table per team, league leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldline.functions.arrays import first_max, pick_fields, sum_field
from fieldline.operators.asof import asof_join
from fieldline.operators.merge import latest_per_key, merge_latest
from fieldline.operators.lookup import computed_once
from fieldline.plans.teams import BEST_PASSER_FIELDS, TOP_SCORER_FIELDS, decode, feed
from fieldline.session import work_path
from fieldline.sinks.files import json_line
from fieldline.sources.tables import read_table

SHEET_COLUMNS = ["sheet_id", "team_name", "season", "matchday", "team_score", "scorers", "updated_at"]
STATS_COLUMNS = ["sheet_id", "team_name", "team_score", "team_total_goals", "top_scorer", "best_passer"]
PLAYER = ["team_name", "scorer_first_name", "scorer_last_name"]
CURRENT_COLUMNS = ["team_name", "sheet_id", "matchday", "team_score", "team_total_goals", "updated_at"]


def sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_sheets", SHEET_COLUMNS)


def sheet_stats(df: DataFrame) -> DataFrame:
    """Goal total (null when nothing to add), top scorer and best passer of every sheet row."""
    return df.select(
        "sheet_id",
        "team_name",
        "team_score",
        sum_field("scorers", "goals", empty_as_zero=False).alias("team_total_goals"),
        pick_fields(first_max("scorers", "goals"), TOP_SCORER_FIELDS).alias("top_scorer"),
        pick_fields(first_max("scorers", "goal_assists"), BEST_PASSER_FIELDS).alias("best_passer"),
    )


def current_sheets(df: DataFrame) -> DataFrame:
    """Each team's latest sheet: greatest ``updated_at``, ties to the greater ``sheet_id``."""
    return latest_per_key(df, ["team_name"], ["updated_at", "sheet_id"])


def team_sheet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_stats(sheets(spark, data_dir))


def current_state_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "team_name", "sheet_id", "matchday", "team_score",
        sum_field("scorers", "goals", empty_as_zero=False).alias("team_total_goals"), "updated_at",
    )


def team_sheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sheets into a fresh current-state table and return the table.

    ``merge_latest`` is idempotent and order-free: merging the same sheets again, or in
    other batches, leaves the table as it is.
    """
    state_dir = work_path(spark, "team-sheet-state")
    updates = current_state_rows(sheets(spark, data_dir))
    table = merge_latest(spark, updates, state_dir, ["team_name"], ["updated_at", "sheet_id"])
    return table.select(*CURRENT_COLUMNS)


def with_periods(df: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the team's next sheet was issued, null for its last.

    Sheets look for the next one within their month; a month's last sheet takes the first of
    the team's next month that has any. So a team with very many sheets stays in many tasks.
    """
    month = F.date_trunc("month", "valid_from")
    within = Window.partitionBy("team_name", "_month").orderBy("valid_from")
    rows = df.withColumn("_month", month).withColumn("_next", F.lead("valid_from").over(within))
    months = df.groupBy("team_name", month.alias("_month")).agg(F.min("valid_from").alias("_first"))
    following = months.select(
        "team_name", "_month", F.lead("_first").over(Window.partitionBy("team_name").orderBy("_month")).alias("_later")
    )
    joined = rows.join(following, ["team_name", "_month"])
    return joined.withColumn("valid_to", F.coalesce("_next", "_later")).select(*df.columns, "valid_to")


def merge_history(spark: SparkSession, sheets: DataFrame, history_dir: str) -> DataFrame:
    """Merge sheets into the history of what was current when; return the whole history.

    A sheet is current from its issue to that of the team's next one; of sheets issued at the
    same time the greatest id counts. Order and repetition of merges make no difference.
    """
    rows = sheets.select("sheet_id", "team_name", "team_score", F.col("updated_at").alias("valid_from"))
    return merge_latest(spark, rows, history_dir, ["team_name", "valid_from"], ["sheet_id"], derive=with_periods)


def team_sheet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_history(spark, sheets(spark, data_dir), work_path(spark, "team-sheet-history"))


def _player_goals(teams: DataFrame, goals: str) -> DataFrame:
    players = teams.select("team_name", F.explode("scorers").alias("s")).select("team_name", "s.*")
    return players.where("scorer_first_name IS NOT NULL AND scorer_last_name IS NOT NULL AND goals IS NOT NULL").groupBy(
        *PLAYER
    ).agg(F.sum("goals").alias(goals))


def reconcile_players(feed: DataFrame, sheets: DataFrame) -> DataFrame:
    """Players' goals in each team's latest conforming feed line beside those in its current sheet."""
    lines = computed_once(decode(feed)).where("conforms").select("team_name", "received_at", "feed_id", "scorers")
    latest = latest_per_key(lines, ["team_name"], ["received_at", "feed_id"])
    both = _player_goals(latest, "feed_goals").join(_player_goals(current_sheets(sheets), "sheet_goals"), PLAYER, "full")
    status = (
        F.when(F.col("sheet_goals").isNull(), "feed_only").when(F.col("feed_goals").isNull(), "sheet_only")
        .when(F.col("feed_goals") == F.col("sheet_goals"), "equal").otherwise("different")
    )
    return both.select(*PLAYER, "feed_goals", "sheet_goals", status.alias("status"))


def player_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the JSON feed and the typed sheets disagree about a player."""
    return reconcile_players(feed(spark, data_dir), sheets(spark, data_dir))


def lines_with_sheets(feed: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every conforming feed line beside the team's sheet that was current when it arrived."""
    lines = computed_once(decode(feed)).where("conforms").select("feed_id", "team_name", "received_at", F.col("team_score").alias("feed_score"))
    issued = sheets.select("team_name", "sheet_id", "updated_at", F.col("team_score").alias("sheet_score"))
    return asof_join(lines, issued, "team_name", "received_at", "updated_at", ["sheet_id"])


def team_feed_sheet_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both upstreams said about a team at the time of each feed line."""
    return lines_with_sheets(feed(spark, data_dir), sheets(spark, data_dir))


#: Reports by what grouping_id says is left out of season, matchday and team.
GOAL_LEVELS = {0: "team_matchday", 1: "matchday", 2: "team", 3: "season", 7: "all"}


def goal_subtotals(sheets: DataFrame) -> DataFrame:
    """Goals and sheets by season, matchday and team with all subtotals.

    The latest sheet of a team for a matchday counts. A null matchday is a group of its own;
    ``level`` tells it from a subtotal.
    """
    keys = ["season", "matchday", "team_name"]
    latest = latest_per_key(sheets.select(*keys, "updated_at", "sheet_id", "scorers"), keys, ["updated_at", "sheet_id"])
    goals = latest.select(*keys, F.coalesce(sum_field("scorers", "goals"), F.lit(0)).alias("goals"))
    sets = [["season", "matchday", "team_name"], ["season", "matchday"], ["season", "team_name"], ["season"], []]
    totals = goals.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
        F.grouping_id().alias("out"), F.sum("goals").alias("goals"), F.count(F.lit(1)).alias("sheets")
    )
    level = F.coalesce(*[F.when(F.col("out") == k, name) for k, name in GOAL_LEVELS.items()])
    return totals.select(level.alias("level"), *keys, "goals", "sheets")


def team_goal_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_subtotals(sheets(spark, data_dir))


def league_top_scorers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` leading scorers over each team's current sheet (a top-k report)."""
    current = current_sheets(sheets(spark, data_dir))
    players = current.select("team_name", F.explode("scorers").alias("s")).where(
        F.col("s.scorer_first_name").isNotNull() & F.col("s.scorer_last_name").isNotNull() & F.col("s.goals").isNotNull()
    )
    totals = players.groupBy(
        "team_name", F.col("s.scorer_first_name").alias("scorer_first_name"), F.col("s.scorer_last_name").alias("scorer_last_name")
    ).agg(F.sum("s.goals").alias("goals"))
    order = [F.col("goals").desc(), "team_name", "scorer_last_name", "scorer_first_name"]
    # orderBy + limit plans as a per-partition top-k merged once; the window then numbers k rows.
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "team_name", "scorer_first_name", "scorer_last_name", "goals",
    )


def stats_json_lines(stats: DataFrame) -> DataFrame:
    """One JSON object per stats row, fields in schema order, nulls written as ``null``."""
    return stats.select(json_line([F.col(c) for c in STATS_COLUMNS]).alias("json"))


def team_stats_json_export_job(stats: DataFrame, output_dir: str) -> None:
    """Write the JSON lines as text files into ``output_dir``."""
    stats_json_lines(stats).write.mode("errorifexists").text(output_dir)


def team_stats_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_path(spark, "team-stats-json")
    team_stats_json_export_job(team_sheet_stats(spark, data_dir), out)
    return spark.read.text(out).select(F.col("value").alias("json"))


# Reference SQL (DuckDB, tables registered as views under their names).

TEAM_SHEET_STATS_SQL = """
WITH s AS (
  SELECT sheet_id, team_name, team_score, scorers,
         list_filter(list_transform(scorers, lambda x: x.goals), lambda g: g IS NOT NULL) AS goals,
         list_position(list_transform(scorers, lambda x: x.goals), list_max(list_transform(scorers, lambda x: x.goals))) AS top_pos,
         list_position(list_transform(scorers, lambda x: x.goal_assists),
                       list_max(list_transform(scorers, lambda x: x.goal_assists))) AS pass_pos
  FROM team_sheets)
SELECT sheet_id, team_name, team_score,
       CASE WHEN len(goals) > 0 THEN CAST(list_sum(goals) AS BIGINT) END AS team_total_goals,
       CASE WHEN top_pos IS NOT NULL THEN struct_pack(
            first_name := scorers[top_pos].scorer_first_name, last_name := scorers[top_pos].scorer_last_name,
            goals := scorers[top_pos].goals, games := scorers[top_pos].games) END AS top_scorer,
       CASE WHEN pass_pos IS NOT NULL THEN struct_pack(
            scorer_first_name := scorers[pass_pos].scorer_first_name,
            scorer_last_name := scorers[pass_pos].scorer_last_name,
            goals := scorers[pass_pos].goals, goal_assists := scorers[pass_pos].goal_assists) END AS best_passer
FROM s
"""

TEAM_SHEET_UPSERT_SQL = """
WITH c AS (
  SELECT DISTINCT ON (team_name) * FROM team_sheets ORDER BY team_name, updated_at DESC, sheet_id DESC)
SELECT team_name, sheet_id, matchday, team_score,
       CASE WHEN len(list_filter(list_transform(scorers, lambda x: x.goals), lambda g: g IS NOT NULL)) > 0
            THEN CAST(list_sum(list_transform(scorers, lambda x: x.goals)) AS BIGINT) END AS team_total_goals,
       updated_at
FROM c
"""

TEAM_SHEET_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (team_name, updated_at) sheet_id, team_name, team_score, updated_at AS valid_from
  FROM team_sheets ORDER BY team_name, updated_at, sheet_id DESC)
SELECT *, lead(valid_from) OVER (PARTITION BY team_name ORDER BY valid_from) AS valid_to FROM d
"""

LEAGUE_TOP_SCORERS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (team_name) * FROM team_sheets ORDER BY team_name, updated_at DESC, sheet_id DESC),
p AS (SELECT team_name, unnest(scorers) AS s FROM c),
t AS (
  SELECT team_name, s.scorer_first_name AS scorer_first_name, s.scorer_last_name AS scorer_last_name,
         CAST(sum(s.goals) AS BIGINT) AS goals
  FROM p WHERE s.scorer_first_name IS NOT NULL AND s.scorer_last_name IS NOT NULL AND s.goals IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY goals DESC, team_name, scorer_last_name, scorer_first_name) AS INTEGER) AS rank,
       team_name, scorer_first_name, scorer_last_name, goals
FROM t ORDER BY goals DESC, team_name, scorer_last_name, scorer_first_name LIMIT 10
"""

TEAM_GOAL_SUBTOTALS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (season, matchday, team_name) season, matchday, team_name,
         coalesce(list_sum(list_transform(scorers, lambda x: x.goals)), 0) AS goals
  FROM team_sheets ORDER BY season, matchday, team_name, updated_at DESC, sheet_id DESC)
SELECT CASE grouping(season, matchday, team_name)
         WHEN 0 THEN 'team_matchday' WHEN 1 THEN 'matchday' WHEN 2 THEN 'team' WHEN 3 THEN 'season' ELSE 'all' END AS level,
       season, matchday, team_name, CAST(sum(goals) AS BIGINT) AS goals, count(*) AS sheets
FROM c GROUP BY GROUPING SETS ((season, matchday, team_name), (season, matchday), (season, team_name), (season), ())
"""
