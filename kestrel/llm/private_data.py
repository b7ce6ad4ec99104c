"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. A name that
keeps appearing in texts with the same number still reveals whose it is, so the words of such texts
are judged by information: a term discloses an entity by their pointwise mutual information over the
corpus, as a share of what there is to learn about the entity. Terms above a threshold are removed
wherever they occur, and the data itself is generalised to its kind.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm.fingerprints import let
from kestrel.llm.storage import stored
from kestrel.session import table_path

#: Where a search may start: after the last match, or where no character of the class comes before.
#: Starts inside a run would fail as its first character does, at a cost that grows with its square.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole runs of digits with single separators, of 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPAN = "struct<start:int,kind:int,end:int>"

#: Characters before and after personal data that tell copies of a text from other texts.
REACH = 60
TERM = r"\p{L}[\p{L}\p{M}'-]+"
#: Share of an entity's information that a term may give away.
THRESHOLD = 0.8
#: How many terms of an entity may be due to chance, on average.
BY_CHANCE = 0.01


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All matches from left to right, or those ``wanted``: (start, hit), counted in code points.

    Each one found is appended to an array, so leave out those that aren't needed if there may be many.
    """
    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return let(both, lambda x: _walk(x["gaps"], x["hits"], wanted))


def personal_data(text: Column) -> Column:
    """Personal data in a text: an array of (start, kind, end, hit), by start, then kind.

    Matches of a kind don't overlap. Those of a wrong length, with a number over 255 in an IP
    address or a wrong check digit in a card number are dropped, and their text isn't searched again.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")

    def of_kind(kind: str, hint: str, is_right: Callable[[Column], Column]) -> Column:
        found = F.transform(F.filter(matches(text, PATTERNS[kind]), is_right), lambda match: _span(match, KINDS.index(kind)))
        return F.when(text.rlike(hint), found).otherwise(none)

    return F.array_sort(F.concat(
        of_kind("email", "@", lambda match: F.lit(True)), of_kind("ip", r"[0-9]\.[0-9]", _is_ip),
        of_kind("card", "[0-9]", _is_card), of_kind("phone", r"\+[0-9]", _is_phone),
    ))


def _walk(gaps: Column, hits: Column, wanted: Callable[[Column], Column] | None) -> Column:
    """Positions of the hits, from the lengths of the texts between them."""
    empty = F.array().cast("array<struct<start:int,hit:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(seen: Column, i: Column) -> Column:
        at, hit = seen["at"] + F.length(F.get(gaps, i)), F.get(hits, i)
        more = F.concat(seen["found"], F.array(F.struct(at.alias("start"), hit.alias("hit"))))
        return F.struct((at + F.length(hit)).alias("at"), (F.when(wanted(hit), more).otherwise(seen["found"]) if wanted else more).alias("found"))

    walked = F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, step, lambda seen: seen["found"])
    return F.when(F.size(hits) == 0, empty).otherwise(walked)


def _span(match: Column, kind: int) -> Column:
    end = match["start"] + F.length(match["hit"])
    return F.struct(match["start"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["hit"].alias("hit"))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match["hit"], "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match["hit"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _is_card(match: Column) -> Column:
    """The Luhn rule: every second digit from the right is doubled, and digit sums end in 0."""
    def part(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    digits = F.filter(F.split(F.reverse(_digits(match)), ""), lambda digit: digit != "")
    return F.aggregate(F.transform(digits, part), F.lit(0), lambda a, b: a + b) % 10 == 0


def sensitive_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, base, spans): personal data in ``docs`` (doc_id, text), and the same with terms.

    Both are arrays of (start, kind, end), by start, then kind; ``kind`` counts in :data:`KINDS`,
    and positions count code points, the end not included. A term is a word that gives away
    ``threshold`` of an entity's information and shares more texts with it than chance explains. It is
    added wherever it stands outside personal data, also in texts without the entity. Texts in which
    an entity has the same surroundings count as copies, and as evidence once; an entity with one
    surrounding has no terms. Null and empty texts have no spans. Each row of ``docs`` gives one
    row, also if ids repeat; rows that share an id but not a text keep their own spans.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    text, has_data = F.col("text"), F.size("base") > 0
    found = stored(
        rows.select("doc_id", "text", personal_data(text).alias("base")).select(
            "doc_id", F.xxhash64("text").alias("text_id"), "base",
            F.transform("base", lambda s: F.xxhash64(F.transform(_surroundings(text, s), lambda w: F.lower(w["hit"])))).alias("around"),
            F.when(has_data, _distinct_words(_replaced(text, F.col("base"), lambda span: F.lit(" ")))).alias("words"),
        ),
        "found",
    )
    giving_away = _disclosing_terms(rows, found, threshold)
    with_terms = (
        rows.select(F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text"), F.explode(_distinct_words(text)).alias("word"))
        .join(giving_away, "word", "left_semi").groupBy("of_doc", "of_text").agg(F.collect_set("word").alias("terms"))
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("of_doc"))
    terms = matches(text, TERM, lambda hit: F.array_contains("terms", F.lower(hit)))
    more = (
        rows.join(with_terms, same_row & (F.xxhash64("text") == F.col("of_text"))).groupBy("of_doc", "of_text")
        .agg(F.first("text").alias("text"), F.first("terms").alias("terms"))
        .select("of_doc", "of_text", F.transform(terms, lambda m: _place(_span(m, len(PATTERNS)))).alias("more"))
    )
    base, none = F.transform("base", _place), F.array().cast(f"array<{SPAN}>")
    outside = F.filter(
        F.coalesce("more", none), lambda t: ~F.exists("base", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    )
    return found.join(more, same_row & (F.col("text_id") == F.col("of_text")), "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.concat(base, outside)).alias("spans")
    )


def _place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _surroundings(text: Column, span: Column) -> Column:
    """Words near a span, without those cut off at the end of its reach: (start, end, hit)."""
    def words(first: Column, last: Column) -> Column:
        found = matches(F.substring(text, first + 1, last - first), TERM)
        placed = F.transform(found, lambda m: F.struct(
            (first + m["start"]).alias("start"), (first + m["start"] + F.length(m["hit"])).alias("end"), m["hit"].alias("hit")
        ))
        return F.filter(placed, lambda w: ((w["start"] > first) | (first == 0)) & ((w["end"] < last) | (last == F.length(text))))

    before = words(F.greatest(span["start"] - REACH, F.lit(0)), span["start"])
    return F.concat(before, words(span["end"], F.least(span["end"] + REACH, F.length(text))))


def _disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """(word): terms that give away at least ``threshold`` of what there is to know of an entity."""
    # One row for each text and entity in it.
    entities = (
        found.where(F.size("base") > 0).withColumn("row", F.monotonically_increasing_id())
        .select("row", "words", F.explode(F.arrays_zip("base", "around")).alias("x"))
        .groupBy("row", F.lower("x.base.hit").alias("of")).agg(F.min("x.around").alias("around"), F.first("words").alias("words"))
    )
    judged = entities.groupBy("of").agg(F.count("*").alias("of_docs"), F.count_distinct("around").alias("of_places")).where("of_places > 1")
    pairs = stored(
        entities.join(judged, "of").select("of", "of_docs", "of_places", "around", F.explode("words").alias("word"))
        .groupBy("of", "of_docs", "of_places", "word", "around").agg(F.count("*").alias("copies"))
        .groupBy("of", "of_docs", "of_places", "word").agg(F.sum("copies").alias("together"), F.count("*").alias("places"))
        .where("places > 1"),
        "pairs",
    )
    spread = stored(docs.select(F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("word_docs")), "spread")
    total, kinds = F.lit(float(max(2, found.count()))), max(1, spread.count())
    information = F.log2(total / F.col("of_docs"))
    shared = F.log2(total * F.col("together") / (F.col("of_docs") * F.col("word_docs")))
    # Chernoff's bound on the chance that a word of this frequency is in so many of the entity's places.
    places, apart = F.col("places"), F.col("of_places") - F.col("places")
    surprise = places * F.log2(places * total / (F.col("of_places") * F.col("word_docs"))) + F.when(
        apart > 0, apart * F.log2(apart / F.col("of_places"))
    ).otherwise(0)
    return stored(
        pairs.join(spread, "word").where((shared >= threshold * information) & (surprise >= math.log2(kinds / BY_CHANCE)))
        .select("word").distinct(),
        "terms",
    )


def sanitised(text: Column, spans: Column) -> Column:
    """A text with its spans replaced by their kind in brackets, and terms by ``[...]``."""
    labels = F.array(*(F.lit("[...]" if kind == "term" else f"[{kind}]") for kind in KINDS))
    return _replaced(text, spans, lambda span: F.get(labels, span["kind"]))


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        after = F.struct(span["end"].alias("at"), F.concat(seen["text"], kept, label(span)).alias("text"))
        overlaps = F.struct(F.greatest(seen["at"], span["end"]).alias("at"), seen["text"].alias("text"))
        return F.when(span["start"] >= seen["at"], after).otherwise(overlaps)

    return F.aggregate(spans, start, step, lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents, with the terms that give it away."""
    def joined(spans: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return sensitive_spans(docs).select("doc_id", *map(count, PATTERNS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
