"""Personal data in texts, and the terms that would give it away after its removal.

Addresses and numbers are found by pattern. What remains can still disclose them: a word
that stands near one person's address and hardly anywhere else in the corpus tells who is
meant. How strongly is measured by co-occurrence: the share of a term's documents in which
it stands beside the protected value. Terms above one threshold are generalised, those
above a higher one removed. Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.session import work_path

KINDS = ("email", "ip", "card", "phone")
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: Possessive, and begun only where a run begins, so that no long run is walked through twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has no match of the pattern either.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

#: Words on either side of a protected value that are weighed, and how they look.
CONTEXT_CHARS = 80
TERM = r"[\p{L}\p{N}]+"
#: Different contexts of one value in which a term must stand before it is judged.
MIN_CONTEXTS = 3
#: Share of a term's documents that hold the value: generalise, remove.
GENERALISE, REMOVE = 0.5, 0.9

#: Texts are searched in passages of at least so many characters, so that the work grows with
#: the text alone. They end after a sign that no match and no word holds, or a letter before a space.
PASSAGE_CHARS = 2048
_PASSAGE = rf"(?s).{{{PASSAGE_CHARS},}}?(?:[^\p{{L}}\p{{N}}._%+@()\x20-]|\p{{L}}(?=\x20)|\z)|.+"

#: All kinds of spans in the order in which they are listed.
_ORDER = (*KINDS, "term_general", "term_removed")
_SPANS = "array<struct<rank: int, start: bigint, end: bigint, kind: string, value: string>>"


def _spans(text: Column, pattern: Column, kind: str) -> Column:
    """Where a pattern matches: the lengths of matches and of the gaps between them, added up."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = (start + F.length(pair["match"])).cast("bigint")
        place = F.lit(_ORDER.index(kind)).alias("rank"), start.cast("bigint").alias("start"), end.alias("end")
        span = F.struct(*place, F.lit(kind).alias("kind"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.aggregate(pairs, none, add)["found"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's digits pass the checksum of card numbers."""
    digits = F.reverse(_digits(value))

    def weigh(i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weigh), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.rlike(v, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _passages(text: Column) -> Column:
    """The text in passages: where each starts, its text, and its spans counted from there."""
    parts = F.when(F.length(text) <= 2 * PASSAGE_CHARS, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(_PASSAGE), F.lit(0)))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start: bigint, text: string>>").alias("parts"))

    def add(done: Column, part: Column) -> Column:
        placed = F.array(F.struct(done["at"].alias("start"), part.alias("text")))
        return F.struct((done["at"] + F.length(part)).cast("bigint").alias("at"), F.concat(done["parts"], placed).alias("parts"))

    def found(part: Column, kind: str) -> Column:
        hint = F.contains(part, F.lit("@")) if kind == "email" else F.rlike(part, F.lit(_HINTS[kind]))
        spans = F.filter(_spans(part, F.lit(PATTERNS[kind]), kind), lambda s: _VALID[kind](s["value"]))
        return F.when(hint, spans).otherwise(F.array().cast(_SPANS))

    return F.transform(
        F.aggregate(parts, none, add)["parts"],
        lambda p: F.struct(p["start"].alias("start"), p["text"].alias("text"), F.concat(*[found(p["text"], k) for k in KINDS]).alias("spans")),
    )


def _searched(text_col: str) -> Column:
    return _passages(F.coalesce(F.col(text_col), F.lit("")))


def _search(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("_passages", _searched(text_col))


def _all_spans(passages: Column | str) -> Column:
    """The spans of all passages, counted from the start of the text, by kind, then start."""
    move = lambda p: lambda s: F.struct(
        s["rank"].alias("rank"), (s["start"] + p["start"]).alias("start"), (s["end"] + p["start"]).alias("end"), s["kind"].alias("kind"), s["value"].alias("value")
    )
    return F.array_sort(F.flatten(F.transform(passages, lambda p: F.transform(p["spans"], move(p)))))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column _found: all spans (kind, start, end, value), by kind, then start.

    Positions count code points, the end is exclusive. Matches of a kind do not overlap and
    those that fail its check are dropped. Null and empty texts have none.
    """
    return docs.withColumn("_found", _all_spans(_searched(text_col)))


def mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row, doc, value, context): what stands around each protected value, in lower case.

    row is a number of the document's own, doc a hash of the whole text. Words cut by the edge of the context are left out.
    """
    own = F.monotonically_increasing_id().alias("row")
    searched = _search(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), own), "text")
    beside = lambda i, start: F.coalesce(F.substr(F.get("_passages", i)["text"], F.lit(start), F.lit(CONTEXT_CHARS)), F.lit(""))
    wide = F.transform(
        "_passages",
        lambda p, i: F.struct(
            p["start"].alias("start"), p["spans"].alias("spans"), p["text"].alias("text"),
            beside(i - 1, -CONTEXT_CHARS).alias("before"), beside(i + 1, 1).alias("after"),
        ),
    )
    held = searched.select("id", "row", F.xxhash64("text").alias("doc"), F.explode(F.filter(wide, lambda p: F.size(p["spans"]) > 0)).alias("p"))
    lead = F.length("p.before")
    text = F.concat("p.before", "p.text", "p.after").alias("text")
    near = held.select("id", "row", "doc", text, lead.alias("lead"), (F.col("p.start") - lead).alias("skipped"), F.explode("p.spans").alias("s"))
    start, end = F.col("s.start") + F.col("lead"), F.col("s.end") + F.col("lead")
    before = F.substr("text", F.greatest(F.lit(1), start + 1 - CONTEXT_CHARS).cast("int"), F.least(F.lit(CONTEXT_CHARS), start).cast("int"))
    after = F.substr("text", (end + 1).cast("int"), F.lit(CONTEXT_CHARS))
    before = F.when(start + F.col("skipped") <= CONTEXT_CHARS, before).otherwise(F.regexp_replace(before, r"^\S*", ""))
    after = F.when(F.length(after) < CONTEXT_CHARS, after).otherwise(F.regexp_replace(after, r"\S*$", ""))
    context = F.concat(before, F.lit(" "), after)
    return near.select("id", "row", "doc", F.col("s.value").alias("value"), F.lower(context).alias("context"))


def disclosing_terms(near: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(value, term, share) for terms that give a protected value away.

    ``near`` holds the ``mentions`` in ``docs``. A term is judged once it stands in three
    different contexts of the value, so copies of a text are no evidence; its share is the
    documents with the term beside the value among all documents of the corpus that hold it. A term that stands
    beside many other values cannot reach the threshold and is not looked up in the corpus.
    Words of every length are weighed, as names can be short; the value's own parts are not.
    """
    others = F.replace("context", F.lower("value"), F.lit(" "))
    words = F.explode(F.array_distinct(F.regexp_extract_all(others, F.lit(TERM), F.lit(0))))
    terms = near.select("value", "row", "doc", F.xxhash64("context").alias("context"), words.alias("term"))
    judged = terms.groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("docs"))
    judged = judged.where(F.col("contexts") >= MIN_CONTEXTS)
    least = terms.groupBy("term").agg(F.count_distinct("doc").alias("least"))
    possible = judged.join(least, "term").where(F.col("docs") >= GENERALISE * F.col("least"))
    candidates = _table(possible.select("value", "term", "docs"))
    asked = candidates.select("term").distinct()
    held = F.explode(F.array_distinct(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}]+")))
    corpus = docs.select(held.alias("term")).join(asked, "term", "left_semi").groupBy("term").agg(F.count("*").alias("all"))
    share = F.least(F.lit(1.0), F.col("docs") / F.col("all"))
    return candidates.join(corpus, "term").select("value", "term", share.alias("share")).where(F.col("share") >= GENERALISE)


def _table(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder, so that the planner sees how many they are."""
    folder = work_path(rows.sparkSession, "terms")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with _passages: the text in parts (start, text, spans), the spans counted from
    the part's start. They mark personal data and the terms that give a document's values away.

    Added spans have the kind term_general or term_removed and follow the others. They stand
    in documents that hold the value given away; documents without personal data stay as
    they are. Rows without an id get no added spans.
    """
    near = _table(mentions(docs, id_col, text_col))
    telling = disclosing_terms(near, docs, text_col)
    removed = F.col("share") >= REMOVE
    held = near.select(F.col("id").alias("_id"), "value").where("id IS NOT NULL").join(telling, "value")
    terms = _table(held.groupBy("_id").agg(
        F.array_sort(F.collect_set(F.when(removed, F.col("term")))).alias("_gone"),
        F.array_sort(F.collect_set(F.when(~removed, F.col("term")))).alias("_general"),
    ))

    def spans(text: Column, column: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(column, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        return F.when(F.size(column) > 0, _spans(text, pattern, kind)).otherwise(F.array().cast(_SPANS))

    def add(p: Column) -> Column:
        every = F.concat(p["spans"], spans(p["text"], "_general", "term_general"), spans(p["text"], "_gone", "term_removed"))
        return F.struct(p["start"].alias("start"), p["text"].alias("text"), every.alias("spans"))

    joined = _search(docs, text_col).join(terms, F.col(id_col) == terms["_id"], "left")
    told = F.when(F.col("_id").isNull(), F.col("_passages")).otherwise(F.transform("_passages", add))
    return joined.withColumn("_passages", told).drop("_id", "_gone", "_general")


def clean_text(text: Column, found: Column) -> Column:
    """The text with each span replaced by the name of its kind; removed terms leave nothing."""
    # Of spans that start together the longest counts: a name that begins an address goes with it.
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), s["end"].alias("end"), s["kind"].alias("kind"))))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        kept = F.substr(text, (done["at"] + 1).cast("int"), F.greatest(F.lit(0), s["start"] - done["at"]).cast("int"))
        sign = F.when(s["kind"] == "term_removed", "").otherwise(F.concat(F.lit("["), F.upper(F.regexp_replace(s["kind"], "_.*", "")), F.lit("]")))
        parts = F.when(s["end"] > done["at"], F.concat(done["parts"], F.array(kept, sign))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, (done["at"] + 1).cast("int")))
    return F.when(F.size(found) > 0, F.aggregate(ordered, none, add, end)).otherwise(text)


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data and telling terms taken out of the text."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # whatever its columns are called
    found = sanitise(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row))
    parts = F.transform("_passages", lambda p: clean_text(p["text"], p["spans"]))
    cleaned = F.when(F.col("text").isNotNull(), F.array_join(parts, "")).alias(text_col)
    return found.select(*[cleaned if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, with the terms that tell it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = sanitise(docs).select("doc_id", _all_spans("_passages").alias("_found"))
    count = lambda kind: F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("_found", lambda s: ~F.startswith(s["kind"], F.lit("term")))
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("_found")).alias("spans"))
