"""Team statistics: raw JSON lines of team records -> per-line totals, leaders, slogan, user reply.

Each feed line is decoded strictly (see ``fieldline.functions.jsonlines``), judged by the
rules in order, and computed with array expressions inside the task that read it. The
only joins are with two small dictionaries (slogans, user replies), so a line never
shuffles on its way to the output; reports group by file, team or player.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.functions.arrays import first_max, pick_fields, sum_field
from fieldline.functions.jsonlines import TEAM_FIELDS, conformance_reason, decode_fields, strict_json
from fieldline.operators.enrich import USER_FIELDS, decode_user_reply, fetch_distinct, stored_fetcher, with_replies
from fieldline.operators.lookup import computed_once, require_match
from fieldline.operators.quality import Rule, RuleViolation, first_error, fail_fast
from fieldline.operators.similar import closest_names
from fieldline.session import materialize, run_instant, work_path
from fieldline.sinks.tables import append_to_table
from fieldline.sources.files import read_json_lines
from fieldline.sources.tables import read_table

TEAM_NAME_ERROR = "Team name must not be empty or NULL"
SLOGAN_ERROR = "No slogan found for the team: "

# Output struct of the top scorer: (output field, scorer field).
TOP_SCORER_FIELDS = {"first_name": "scorer_first_name", "last_name": "scorer_last_name", "goals": "goals", "games": "games"}
# Output struct of the best passer; ``compat`` fills its goals from the passer's games.
BEST_PASSER_FIELDS = {
    "scorer_first_name": "scorer_first_name", "scorer_last_name": "scorer_last_name",
    "goals": "goals", "goal_assists": "goal_assists",
}
BEST_PASSER_COMPAT_FIELDS = {**BEST_PASSER_FIELDS, "goals": "games"}

FEED_COLUMNS = ["feed_id", "file_name", "line_no", "received_at", "value"]
# Tell every line of every run of the file job apart.
LINE_KEYS = ["run_id", "feed_id"]
OUTPUT_COLUMNS = [
    "team_name", "team_score", "team_total_goals", "team_slogan",
    "team_scorer_stats", "best_passer_stats", "api_out", "ingestion_date",
]


def feed(spark: SparkSession, data_dir: str, table: str = "team_feed") -> DataFrame:
    return read_table(spark, data_dir, table, FEED_COLUMNS)


def checked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed that was checked before delivery, for the jobs that stop at a broken rule."""
    return feed(spark, data_dir, "team_feed_clean")


def slogans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_slogans", ["team_name", "team_slogan"])


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_replies", ["user_id", "status", "body"])


# ---------------------------------------------------------------------------------------
# Decoding and per-line statistics.


def decode(lines: DataFrame, value: str = "value", nullable: tuple[str, ...] = ()) -> DataFrame:
    """Add ``reason`` (null when the line conforms), ``conforms`` and the typed fields.

    Lines conform with a null in the fields ``nullable`` too.
    """
    parsed = lines.withColumn("_json", strict_json(value))
    typed = decode_fields("_json", TEAM_FIELDS)
    reason = conformance_reason(value, "_json", TEAM_FIELDS, nullable)
    return (
        parsed.withColumn("reason", reason)
        .withColumn("conforms", F.col("reason").isNull())
        .withColumns({name: F.when(F.col("conforms"), col) for name, col in typed.items()})
        .drop("_json")
    )


def line_stats(df: DataFrame, compat: bool = False) -> DataFrame:
    """Per-line goal total, top scorer and best passer from the ``scorers`` array.

    Leaders are the first element with the maximum (array order breaks ties).
    ``compat`` fills the passer's ``goals`` from its ``games``, as readers of the older output expect.
    """
    passer_fields = BEST_PASSER_COMPAT_FIELDS if compat else BEST_PASSER_FIELDS
    return df.withColumns(
        {
            "team_total_goals": sum_field("scorers", "goals"),
            "team_scorer_stats": pick_fields(first_max("scorers", "goals"), TOP_SCORER_FIELDS),
            "best_passer_stats": pick_fields(first_max("scorers", "goal_assists"), passer_fields),
        }
    )


def api_id(name: Column | str) -> Column:
    """Repeatable user id 1..10 from a name: 1 + (first 8 hex digits of its MD5) mod 10."""
    name = F.col(name) if isinstance(name, str) else name
    return (F.conv(F.substring(F.md5(name), 1, 8), 16, 10).cast("bigint") % 10) + 1


# Range of user ids asked of the reply service.
API_ID_MIN, API_ID_MAX = 1, 10


def random_api_id(seed: int | None = None) -> Column:
    """A user id drawn uniformly from 1..10 per row."""
    return (F.floor(F.rand(seed) * (API_ID_MAX - API_ID_MIN + 1)) + API_ID_MIN).cast("bigint")


# ---------------------------------------------------------------------------------------
# The full team statistics job.


def team_rules(with_reply: bool = True) -> list[Rule]:
    """The rules of the team job, in the order they are judged."""
    rules = [
        Rule("conformance", F.col("conforms"), "line does not conform to the team schema"),
        Rule("team_name", F.col("team_name").isNotNull() & (F.col("team_name") != ""), TEAM_NAME_ERROR),
        Rule("scorers", F.size("scorers") > 0, "scorers must not be empty"),
        Rule("slogan", F.col("_slogan_found"), "no slogan found for the team"),
    ]
    if with_reply:
        rules.append(Rule("api_reply", F.col("_reply_ok"), "user reply has no status 200 with data"))
    return rules


def judge_feed(
    lines: DataFrame,
    slogan_table: DataFrame,
    fetch,
    as_of: _dt.datetime | None = None,
    compat: bool = False,
    seed: int | None = None,
) -> DataFrame:
    """Decode, compute and enrich every feed line; ``error`` names the first broken rule.

    The slogan dictionary is joined as the planner sees fit; the reply service is
    asked once per distinct user id and the replies joined back.
    """
    decoded = line_stats(computed_once(decode(lines)), compat=compat)  # statistics that nobody reads are left out
    dictionary = slogan_table.select(
        F.col("team_name").alias("_slogan_name"), F.col("team_slogan"), F.lit(True).alias("_slogan_found")
    )
    with_slogan = decoded.join(dictionary, F.col("team_name") == F.col("_slogan_name"), "left").drop("_slogan_name")
    with_id = with_slogan.withColumn("_api_id", random_api_id(seed))
    # Ids are drawn from 1..10, so the ten replies are fetched once up front and
    # broadcast; each row's draw is evaluated once, on its own side of the join.
    domain = lines.sparkSession.range(API_ID_MIN, API_ID_MAX + 1).select(F.col("id").alias("key"))
    fetched = fetch(domain)
    enriched = with_replies(with_id, "_api_id", F.broadcast(fetched))
    user = decode_user_reply("reply_body")
    enriched = enriched.withColumns(
        {
            "_reply_ok": F.coalesce((F.col("reply_status") == 200) & user["has_data"], F.lit(False)),
            "api_out": F.struct(*[user[name].alias(name) for name, _ in USER_FIELDS]),
        }
    ).withColumn("api_out", F.when(F.col("_reply_ok"), F.col("api_out")))
    instant = run_instant(as_of)
    judged = enriched.withColumns(
        {
            "error": first_error(team_rules()),
            "ingestion_date": F.lit(instant).cast("timestamp"),
        }
    )
    return judged


def needed_by_outputs(judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """What ``team_outputs`` reads, to be held between its two writes.

    Most lines are accepted; their text and decoded scorers would be most of what is held.
    """
    rejected = F.col("error").isNotNull()
    columns = dict.fromkeys([*OUTPUT_COLUMNS, *keep, "feed_id", "file_name", "line_no", "value", "error"])
    return judged.withColumn("value", F.when(rejected, F.col("value"))).select(*columns)


def team_outputs(judged: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the output schema, rejected feed rows with their error), both with ``keep``."""
    accepted = judged.where(F.col("error").isNull()).select(*OUTPUT_COLUMNS, *keep)
    rejected = judged.where(F.col("error").isNotNull()).select(*dict.fromkeys([*keep, "feed_id", "file_name", "line_no", "value", "error"]))
    return accepted, rejected


def team_stats_job(
    spark: SparkSession,
    lines: DataFrame,
    slogan_table: DataFrame,
    fetch,
    table: str,
    dead_letter_dir: str | None = None,
    table_path: str | None = None,
    as_of: _dt.datetime | None = None,
    compat: bool = False,
    keep: Sequence[str] = (),
) -> None:
    """Append accepted lines to ``table``; route rejects to ``dead_letter_dir`` or fail.

    Without a dead-letter folder the job is fail-fast: any broken rule raises before
    anything is written. With one, rejects are written there as JSON lines and the rest
    appended. The judged lines are persisted so both outputs come from one decode.
    ``keep`` names feed columns that both outputs hold too; ``replay_rejects`` needs LINE_KEYS,
    or feed_id alone where no two loads into the table share one.
    """
    judged = needed_by_outputs(judge_feed(lines, slogan_table, fetch, as_of=as_of, compat=compat), keep).persist()
    try:
        accepted, rejected = team_outputs(judged, keep)
        if dead_letter_dir is None:
            first = judged.where(F.col("error").isNotNull()).select("error", "team_name").limit(1).collect()
            if first:
                error, name = first[0]
                if error == "no slogan found for the team":
                    error = SLOGAN_ERROR + str(name)
                raise RuleViolation(error)
        else:
            rejected.write.mode("append").json(dead_letter_dir)
        append_to_table(accepted, table, path=table_path)
    finally:
        judged.unpersist()


def read_rejects(spark: SparkSession, dead_letter_dir: str, with_run: bool = False) -> DataFrame:
    run = "run_id STRING, " if with_run else ""
    return spark.read.schema(f"{run}feed_id BIGINT, file_name STRING, line_no BIGINT, value STRING, error STRING").json(dead_letter_dir)


def replay_rejects(
    spark: SparkSession, table: str, dead_letter_dir: str, remaining_dir: str, slogan_table: DataFrame, fetch
) -> None:
    """Judge dead-letter lines again, by a mended dictionary or service.

    Lines that now pass are appended to ``table``; the others are written to
    ``remaining_dir``, which takes the place of ``dead_letter_dir``. Lines already in the
    table by their run_id (if it has one) and feed_id are not appended again, so a replay that stopped can be repeated
    with a new ``remaining_dir``.
    """
    keys = [k for k in LINE_KEYS if k in spark.table(table).columns]
    loaded = spark.table(table).select(*keys)
    waiting = read_rejects(spark, dead_letter_dir, with_run="run_id" in keys).drop("error").join(loaded, keys, "left_anti")
    judged = materialize(needed_by_outputs(judge_feed(waiting, slogan_table, fetch), keys))
    accepted, rejected = team_outputs(judged, keys)
    append_to_table(accepted, table)
    rejected.write.json(remaining_dir)


def team_stats_file_job(
    spark: SparkSession,
    input_path: str | Sequence[str],
    table: str,
    slogan_table: DataFrame,
    fetch,
    write_method: str = "fail_fast",
    dead_letter_dir: str | None = None,
) -> None:
    """The team job over files of JSON lines, appending to ``table``, which is created if absent.

    ``write_method`` is fail_fast (a broken rule stops the job before anything is written) or
    quarantine (such lines go to ``dead_letter_dir``, the others are appended). Both outputs
    hold LINE_KEYS besides, so that ``replay_rejects`` can take up the rejects of any run.
    """
    if write_method not in ("fail_fast", "quarantine"):
        raise ValueError(f"unknown write method {write_method}")
    if (write_method == "quarantine") != (dead_letter_dir is not None):
        raise ValueError("quarantine needs a dead-letter folder, fail_fast has none")
    lines = read_json_lines(spark, input_path).select(
        F.lit(uuid.uuid4().hex).alias("run_id"), F.monotonically_increasing_id().alias("feed_id"),
        "file_name", F.lit(None).cast("bigint").alias("line_no"), "value",
    )
    team_stats_job(spark, lines, slogan_table, fetch, table, dead_letter_dir, keep=LINE_KEYS)


# ---------------------------------------------------------------------------------------
# Reports over the team_feed / team_slogans / api_replies tables.


def team_feed_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(feed(spark, data_dir)).select("feed_id", "conforms", "reason")


def team_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(feed(spark, data_dir)).select(
        "feed_id", "team_name", "team_score", "scorers", (~F.col("conforms")).alias("corrupt")
    )


def _conforming(lines: DataFrame) -> DataFrame:
    return computed_once(decode(lines)).where("conforms")


def team_total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conforming(feed(spark, data_dir)).select("feed_id", sum_field("scorers", "goals").alias("team_total_goals"))


def top_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _conforming(feed(spark, data_dir)).where(F.size("scorers") > 0)
    return df.select("feed_id", pick_fields(first_max("scorers", "goals"), TOP_SCORER_FIELDS).alias("team_scorer_stats"))


def best_passer(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _conforming(feed(spark, data_dir)).where(F.size("scorers") > 0)
    return df.select(
        "feed_id", pick_fields(first_max("scorers", "goal_assists"), BEST_PASSER_FIELDS).alias("best_passer_stats")
    )


def validated_names(lines: DataFrame) -> DataFrame:
    """feed_id and team_name of the conforming lines; a null or empty name stops the job.

    A line whose only fault is a null name counts as one of them. Spaces are a name.
    """
    df = computed_once(decode(lines, nullable=("team_name",))).where("conforms").select("feed_id", "team_name")
    rule = Rule("team_name", F.col("team_name").isNotNull() & (F.col("team_name") != ""), TEAM_NAME_ERROR)
    return fail_fast(df, [rule])


def team_name_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fail-fast name rule over the checked feed."""
    return validated_names(checked_feed(spark, data_dir))


def team_slogan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory slogan lookup: a conforming line whose name has no slogan fails the job."""
    df = _conforming(checked_feed(spark, data_dir)).where(F.col("team_name").isNotNull()).select("feed_id", "team_name")
    dictionary = slogans(spark, data_dir).select(
        F.col("team_name").alias("_name"), "team_slogan", F.lit(True).alias("_found")
    )
    joined = df.join(dictionary, F.col("team_name") == F.col("_name"), "left")
    guarded = require_match(
        joined, F.col("_found").isNotNull(), F.concat(F.lit(SLOGAN_ERROR), F.col("team_name"))
    )
    return guarded.select("feed_id", "team_name", "team_slogan")


def team_slogan_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _conforming(feed(spark, data_dir)).where(F.col("team_name").isNotNull() & (F.col("team_name") != ""))
    dictionary = slogans(spark, data_dir).select(F.col("team_name"))
    misses = df.select("team_name").join(dictionary, "team_name", "left_anti")
    return misses.groupBy("team_name").agg(F.count(F.lit(1)).alias("lines"))


def team_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest known team for each feed team name without a slogan, to mend misspelt names."""
    misses = materialize(team_slogan_misses(spark, data_dir))
    found = closest_names(misses, slogans(spark, data_dir), "team_name")
    return misses.join(found, "team_name", "left").select("team_name", "lines", "suggestion", "edits")


def api_reply_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    r = replies(spark, data_dir)
    user = decode_user_reply("body")
    return r.select("user_id", "status", user["has_data"].alias("has_data"), *[user[n].alias(n) for n, _ in USER_FIELDS])


def api_user_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct team name with the reply for its repeatable user id (one request per id)."""
    names = _conforming(feed(spark, data_dir)).where(F.col("team_name").isNotNull()).select("team_name").distinct()
    with_id = names.withColumn("api_id", api_id("team_name"))
    fetched = fetch_distinct(with_id, "api_id", stored_fetcher(replies(spark, data_dir)))
    enriched = with_replies(with_id, "api_id", fetched)
    user = decode_user_reply("reply_body")
    ok = F.coalesce((F.col("reply_status") == 200) & user["has_data"], F.lit(False))
    return enriched.select(
        "team_name", "api_id", ok.alias("ok"),
        *[F.when(ok, user[n]).alias(n) for n in ("email", "first_name", "last_name", "avatar")],
    )


def judged_feed(spark: SparkSession, data_dir: str, compat: bool = False, as_of: _dt.datetime | None = None) -> DataFrame:
    return judge_feed(
        feed(spark, data_dir), slogans(spark, data_dir), stored_fetcher(replies(spark, data_dir)),
        as_of=as_of, compat=compat,
    )


def _run_job(spark: SparkSession, data_dir: str, quarantine: bool, compat: bool = False) -> tuple[DataFrame, str | None]:
    root = work_path(spark, "team-stats")
    table = f"team_stats_{uuid.uuid4().hex[:12]}"
    dead = f"{root}/dead-letter" if quarantine else None
    lines = feed(spark, data_dir) if quarantine else checked_feed(spark, data_dir)
    team_stats_job(
        spark, lines, slogans(spark, data_dir), stored_fetcher(replies(spark, data_dir)),
        table, dead_letter_dir=dead, table_path=f"{root}/table", compat=compat,
    )
    return spark.table(table), dead


def team_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fail-fast job: every line must pass every rule, or nothing is appended."""
    out, _ = _run_job(spark, data_dir, quarantine=False)
    return out


def team_stats_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects go to a dead-letter folder; accepted lines are appended and read back."""
    out, _ = _run_job(spark, data_dir, quarantine=True)
    return out


def team_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _run_job(spark, data_dir, quarantine=True, compat=True)
    return out


def team_stats_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter output of the quarantining job, read back."""
    _, dead = _run_job(spark, data_dir, quarantine=True)
    return read_rejects(spark, dead)


def team_reject_replay(spark: SparkSession, data_dir: str, pending: str = "Slogan pending") -> DataFrame:
    """Where every feed line is after missing slogans were added and the rejects replayed, twice."""
    root, table = work_path(spark, "team-replay"), f"team_stats_{uuid.uuid4().hex[:12]}"
    lines, known, fetch = feed(spark, data_dir), slogans(spark, data_dir), stored_fetcher(replies(spark, data_dir))
    folders = [f"{root}/dead-letter", f"{root}/after-replay", f"{root}/after-second-replay"]
    team_stats_job(spark, lines, known, fetch, table, folders[0], table_path=f"{root}/table", keep=["feed_id"])
    added = team_slogan_misses(spark, data_dir).select("team_name", F.lit(pending).alias("team_slogan"))
    completed = materialize(known.unionByName(added))
    for before, after in zip(folders, folders[1:]):
        replay_rejects(spark, table, before, after, completed, fetch)
    first_rejected = read_rejects(spark, folders[0]).select("feed_id", F.lit("replayed").alias("status"))
    loaded = spark.table(table).join(first_rejected, "feed_id", "left").select(
        "feed_id", F.coalesce("status", F.lit("loaded")).alias("status"), "team_slogan", "team_total_goals"
    )
    rejected = read_rejects(spark, folders[-1]).select("feed_id", F.lit("rejected").alias("status"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged_feed(spark, data_dir).where(F.col("error").isNull())


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    players = _accepted(spark, data_dir).select("team_name", F.explode("scorers").alias("s"))
    return players.groupBy("team_name", F.col("s.scorer_first_name").alias("scorer_first_name"),
                           F.col("s.scorer_last_name").alias("scorer_last_name")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("s.goals").alias("goals"),
        F.sum("s.goal_assists").alias("assists"),
    )


def team_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted(spark, data_dir).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("team_total_goals").alias("goals"),
        F.max("team_total_goals").alias("best_line_goals"),
    )


def team_feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = judged_feed(spark, data_dir)
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("conforms").alias("conforming"),
        F.count_if(F.col("error").isNull()).alias("accepted"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        feed(spark, data_dir).groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("feed_id").alias("first_feed_id"))
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB, tables registered as views under their names).

DUPLICATE_FEED_LINES_SQL = """
SELECT value, count(*) AS copies, min(feed_id) AS first_feed_id
FROM team_feed GROUP BY value HAVING count(*) >= 2
"""
