"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

# Possessive forms of the patterns: no match can give characters back, so long texts cost no backtracking.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried on it
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
WORD = r"\p{L}+"
MIN_TEXTS, MIN_DISCLOSED = 3, 0.9


def _passes(kind: Column, value: Column) -> Column:
    """Whether a match is what its pattern looks for: number ranges, digit counts, check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    small = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    at = F.reverse(digits)

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(at, k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, F.floor(digit * 2 / 10).cast("int") + digit * 2 % 10).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0
    return (F.when(kind == "ip", small).when(kind == "card", F.when(n.between(14, 19), luhn).otherwise(False))
            .when(kind == "phone", n.between(10, 15)).otherwise(True))


def _hinted() -> Column:
    return reduce(Column.__or__, [F.col("text").rlike(hint) for hint in HINTS.values()])


def _without_emails() -> Column:
    """The text with spaces for its addresses, whose letters are no words; other personal data has no letters."""
    parts = F.arrays_zip(F.split("text", PATTERNS["email"], -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(PATTERNS["email"]), F.lit(0)).alias("value"))
    blank = F.transform(parts, lambda x: F.concat(x["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(x["value"]), F.lit(0)))))
    return F.when(F.col("text").contains("@"), F.array_join(blank, "")).otherwise(F.col("text"))


def _term_key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _text_terms(texts: DataFrame) -> DataFrame:
    """One row (text_key, term_key) for each different word of each row's text."""
    words = F.regexp_extract_all(_without_emails(), F.lit(WORD), F.lit(0))
    return texts.select("text_key", F.explode(F.array_distinct(F.transform(words, _term_key))).alias("term_key"))


def find_entities(docs: DataFrame) -> DataFrame:
    """All personal data of the patterns, one row each.

    Returns doc_id, text_key (a hash of the text), kind, value, start and end
    (characters, end exclusive).
    Matches are leftmost and do not overlap within a kind; those that fail the
    checks are left out.
    """
    found = F.array(*[F.when(F.col("text").rlike(HINTS[kind]), F.struct(
        F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0)).alias("values"),
        F.split("text", PATTERNS[kind], -1).alias("gaps"))) for kind in PATTERNS])
    matches = (docs.where(_hinted()).select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(found).alias("m"))
               .where("size(m.values) > 0")
               .select("doc_id", "text_key", "m.kind", F.posexplode(F.arrays_zip(
                   F.col("m.values").alias("value"), F.col("m.gaps").alias("gap"))).alias("nth", "x"))
               .where("x.value IS NOT NULL")
               .select("doc_id", "text_key", "kind", "nth", "x.value", F.length("x.gap").alias("gap"))
               .dropDuplicates(["doc_id", "text_key", "kind", "nth"]))
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .where(_passes(F.col("kind"), F.col("value"))).drop("nth", "gap"))


def revealing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame | None:
    """The keys of all terms that give a protected value away, or None if there are none.

    A value's information is log2(texts / texts with it).  Pointwise mutual
    information says how much of it a term discloses: all, if the term occurs
    nowhere else.  Terms that disclose MIN_DISCLOSED of it or more are returned,
    if MIN_TEXTS texts or more hold both, wherever in them.  Copies of a text
    count once.

    Even a term that is in all texts with a value discloses too little of it if it
    is in more than ``most`` texts.  Such terms are ruled out before pairs are formed.
    """
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    n_texts = texts.select("text_key").distinct().count()
    holders = entities.select("text_key", "value").distinct()
    most = F.col("with_value") * F.pow(n_texts / F.col("with_value"), F.lit(1 - MIN_DISCLOSED))
    values = (holders.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
              .where((F.col("with_value") >= MIN_TEXTS) & (F.col("with_value") < n_texts)).withColumn("most", most))
    holders = stored(holders.join(values, "value"))
    largest = holders.agg(F.max("most")).first()[0]
    if largest is None:
        return None
    with_term = (_text_terms(texts.dropDuplicates(["text_key"])).groupBy("term_key").agg(F.count(F.lit(1)).alias("with_term"))
                 .where(F.col("with_term").between(MIN_TEXTS, largest)))
    held = texts.where(_hinted()).join(holders.select("text_key").distinct(), "text_key", "left_semi")
    rare = _text_terms(held).distinct().join(with_term, "term_key")
    pairs = (rare.join(holders, "text_key").where("with_term <= most")
             .groupBy("value", "term_key", "with_value", "with_term", "most").agg(F.count(F.lit(1)).alias("both")))
    terms = stored(pairs.where((F.col("both") >= MIN_TEXTS) & (F.col("both") * F.col("most") >= F.col("with_term") * F.col("with_value")))
                   .select("term_key").distinct())
    return None if terms.isEmpty() else terms


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the terms in all texts: doc_id, text_key, start and end."""
    texts = docs.where("text IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    having = stored(_text_terms(texts).join(terms, "term_key", "left_semi").distinct()
                    .groupBy("text_key").agg(F.collect_list("term_key").alias("term_keys")))
    blanked = texts.join(having, "text_key").select("doc_id", "text_key", "term_keys", _without_emails().alias("text"))
    forms = F.filter(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
                     lambda word: F.array_contains("term_keys", _term_key(word)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    found = (blanked.withColumn("pattern", pattern)
             .select("doc_id", "text_key", F.posexplode(F.arrays_zip(
                 F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("word"),
                 F.split("text", F.col("pattern"), -1).alias("gap"))).alias("nth", "x"))
             .where("x.word IS NOT NULL")
             .select("doc_id", "text_key", "nth", F.length("x.word").alias("size"), F.length("x.gap").alias("gap"))
             .dropDuplicates(["doc_id", "text_key", "nth"]))
    so_far = Window.partitionBy("doc_id", "text_key").orderBy("nth")
    return (found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .select("doc_id", "text_key", (F.col("end") - F.col("size")).alias("start"), "end"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Spans to take out of each text: personal data, and the terms that reveal it, wherever they occur.

    Takes (doc_id, text, ...).  Returns one row per different (doc_id, text)
    with a finding: doc_id, text_key and spans, an array of (start, rank, end,
    kind) sorted by start and kind.  Characters are counted from 0, ends are
    exclusive.  NULL and empty texts hold nothing.
    """
    docs = docs.select("doc_id", "text")
    entities = stored(find_entities(docs))
    spans = entities.select("doc_id", "text_key", "kind", "start", "end")
    if (terms := revealing_terms(docs, entities)) is not None:
        spans = spans.union(find_terms(docs, terms).select("doc_id", "text_key", F.lit("term").alias("kind"), "start", "end"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))


def with_disclosures(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of ``docs``; an empty array where nothing was found."""
    found = find_disclosures(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    joined = docs.drop("spans").withColumn("_text_key", F.xxhash64("text")).join(
        found, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    empty = F.array().cast(found.schema["spans"].dataType)
    return joined.withColumn("spans", F.coalesce("spans", empty)).drop("_id", "_key", "_text_key")


def sanitise_texts(docs: DataFrame) -> DataFrame:
    """Replace personal data by its kind, such as ``[email]``, and revealing terms by ``[term]``.

    Returns the columns of ``docs``; texts without findings are unchanged.
    Where spans overlap, the characters of the first count.
    """
    def rest(k: Column) -> Column:
        """The text between a span and the one before it, and the span's kind."""
        before = F.coalesce(F.get("_ends", k - 1), F.lit(0))
        span = F.get("spans", k)
        kept = F.substr("text", before + 1, F.greatest(span["start"] - before, F.lit(0)))
        return F.when(span["start"] >= before, F.concat(kept, F.lit("["), span["kind"], F.lit("]"))).otherwise("")

    spans = F.expr("transform(spans, (x, k) -> array_max(transform(slice(spans, 1, k + 1), y -> y.end)))")
    text = F.concat(F.array_join(F.transform(F.sequence(F.lit(0), F.size("spans") - 1), rest), ""),
                    F.substr("text", F.element_at("_ends", -1) + 1))
    marked = with_disclosures(docs).withColumn("_ends", spans)
    return marked.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))).select(docs.columns)
