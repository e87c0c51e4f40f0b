"""How the sources of a language differ in the terms they use.

Each language gets its own vocabulary of terms found in enough documents. Exact sparse count
vectors of the documents are added up by source, so a source is as long as the terms it uses.
Pairs of sources are evaluated on those alone: what a pair of unused terms adds is the same
for all of them and counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import slices, text_bytes
from fieldline.session import materialize, work_path
from fieldline.sinks.files import remove_own_path

MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
#: As large as the setting can be: the vocabulary is never cut.
VOCABULARY = 2**31 - 1

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text: runs of letters and characters beyond ASCII, A-Z lower-cased.

    Every list ends with one empty term, which is no real one: a vocabulary may not be empty.
    """
    data, ends = text_bytes(texts)
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[ends[:-1][ends[:-1] < len(data)]] = inside[ends[:-1][ends[:-1] < len(data)]]
    starts = np.flatnonzero(first)
    places = np.concatenate([[0], np.cumsum(inside)])
    bounds = np.concatenate([places[starts], places[-1:]]).astype(np.int32)
    letters = pa.py_buffer(_LOWER[data[inside]].tobytes())
    lists = np.searchsorted(starts, ends)
    bounds = np.insert(bounds, lists[1:], bounds[lists[1:]])
    terms = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.tobytes()), letters)
    return pa.ListArray.from_arrays(pa.array(lists + np.arange(len(lists)), pa.int32()), terms)


def stage_terms(docs: DataFrame, path: str) -> None:
    """Write source and terms of every document, one folder for each language."""
    rows = docs.select("lang", "source", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), split_terms(part.column(2))], names=["lang", "source", "terms"])

    terms = rows.mapInArrow(run, "lang STRING, source STRING, terms ARRAY<STRING>")
    # Read twice and removed: building dictionaries of the terms would not pay.
    plain = terms.select("source", "terms", F.md5("lang").alias("folder")).write.option("parquet.enable.dictionary", "false")
    plain.partitionBy("folder").parquet(path)


def term_counts(terms: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """source, term and count of the terms that at least ``min_docs`` of one language's documents hold.

    The language has as many documents at least, each with an empty term that is not counted.
    """
    counter = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=VOCABULARY).fit(terms)
    known = counter.vocabulary
    vocabulary = terms.sparkSession.createDataFrame(pa.table({"at": pa.array(range(len(known)), pa.int32()), "term": pa.array(known, pa.string())}))
    vectors = counter.transform(terms).select("source", F.unwrap_udt("counts").alias("v"))
    entries = vectors.select("source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
    sums = entries.groupBy("source", F.col("e.indices").alias("at")).agg(F.sum(F.col("e.values").cast("long")).alias("count"))
    return sums.join(vocabulary.where("term != ''"), "at").select("source", "term", "count")


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact at any size."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    above = (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _apart(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)^2 / (p + q)); shares are at most UNIT + 1, so 64 bits hold the square."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(groups: DataFrame, counts: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """The report of ``source_divergence`` from all (lang, source) groups and their term counts."""
    of_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = of_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))
    sizes = materialize(sizes.withColumn("unused", unused))
    used = materialize(counts.join(sizes, ["lang", "source"]).withColumn("p", _share("count", "total", "terms")))

    typical = used.join(of_lang, ["lang", "term"]).withColumn("q", _share("lang_count", "lang_total", "terms")).where("p > q")
    by_term = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").alias("value"))

    other = sizes.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    neither = _apart("unused", "other_unused")
    pairs = sizes.join(other, "lang").where("source != item")
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * neither, F.lit(0)).alias("value"))
    alike = used.groupBy("lang", "source", "unused", "p").agg(F.count(F.lit(1)).alias("n"))
    one = alike.join(other, "lang").where("source != item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (_apart("p", "other_unused") - neither)).alias("value")
    )
    shared = used.select("lang", "term", F.col("source").alias("item"), F.col("unused").alias("other_unused"), F.col("p").alias("q"))
    both = used.join(shared, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        (F.sum(_apart("p", "q") - _apart("p", "other_unused") - _apart("q", "unused")) + F.count(F.lit(1)) * F.first(neither)).alias("value")
    )
    halves = one.unionByName(both)
    swapped = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    by_pair = base.unionByName(halves).unionByName(swapped).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = by_term.withColumn("rank", rank).where(F.col("rank") <= top_terms).unionByName(
        by_pair.withColumn("part", F.lit("pair")).withColumn("rank", rank)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from each other one, and the terms that set it apart.

    ``docs`` has lang, source and text; nulls count as empty texts, other columns are ignored and
    repeated rows count each. A term is kept by a language if ``min_docs`` of its documents hold
    it. A group's share of a kept term is 1 + floor(10^9 (count + 2) / (N + 2 V)), for N kept
    terms in all and V different ones; two shares differ by floor((p - q)^2 / (p + q)).

    Rows of part pair give, for every source, each other source of the language and the
    differences of all kept terms added up. Rows of part term give the ``top_terms`` terms
    that the source uses more than the language as a whole, with their difference. Both are
    ranked by falling value. A language without kept terms has pairs of value 0 alone.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = materialize(docs.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs")))
    langs = groups.groupBy("lang").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    staged, counted = work_path(spark, "terms"), work_path(spark, "term-counts")
    schema = "lang STRING, source STRING, term STRING, count BIGINT"
    spark.createDataFrame([], schema).write.parquet(counted)
    stage_terms(docs, staged)
    for lang, folder in langs.select("lang", F.md5("lang")).collect():  # one vocabulary each
        terms = spark.read.parquet(f"{staged}/folder={folder}")
        term_counts(terms, min_docs).select(F.lit(lang).alias("lang"), "*").write.mode("append").parquet(counted)
    remove_own_path(spark, staged)
    return compare_sources(groups.select("lang", "source"), spark.read.schema(schema).parquet(counted), top_terms)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ, by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
