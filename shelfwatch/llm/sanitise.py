"""Find personal data and the terms that give it away, with Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sides import small_side, stored

# Leftmost matches, one after another.  Possessive quantifiers keep every
# pattern linear in the text; \G lets an address start right where another ended.
_NAME = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BLOCK = 256
_TERM = r"\p{L}{3,}"


def _holds(kind: str, span: Column) -> Column:
    """Whether a match is what it looks like."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":  # Luhn: every second digit from the right counts double, less 9 if over 9
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, at: d.cast("int") * (1 + at % 2))
        luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0
        return F.when(F.length(digits).between(16, 19), luhn).otherwise(False)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into short ones.

    Spark copies an array to append to it, so long lists are put together from
    short ones, in time that grows with their length and not its square.
    """
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(items, at, F.lit(_BLOCK)))


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """All matches of a pattern as structs ``kind, start, end, value``, in code points, end exclusive."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    # The text after the last match is a gap without a match.
    paired = F.filter(F.arrays_zip(matches.alias("value"), gaps.alias("gap")), lambda match: match["value"].isNotNull())

    def place(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + match["gap"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match["value"])).alias("end"), match["value"].alias("value"))
        return F.struct((start + F.length(match["value"])).alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    def place_block(so_far: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(so_far["at"].alias("at"), F.array().cast(_SPANS).alias("found")), place)
        return _bound(placed, lambda done: F.struct(done["at"].alias("at"), F.concat(so_far["found"], F.array(done["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    return _bound(paired, lambda found: F.aggregate(_blocks(found), start, place_block, lambda end: F.flatten(end["found"])))


def personal_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, by kind and start."""
    clues = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
             "ip": text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), "card": text.rlike(r"(?:[0-9][ -]?+){16}")}
    return F.concat(*(
        F.when(clues[kind], F.filter(spans_of(text, kind, F.lit(pattern)), partial(_holds, kind))).otherwise(
            F.array().cast(_SPANS)) for kind, pattern in PATTERNS.items()))


def distinct_texts(found: DataFrame) -> DataFrame:
    """One of the rows ``row, digest, ...`` of every digest; only repeated digests are joined."""
    repeated = found.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeated = small_side(stored(repeated.select("digest", "first"), "repeated-texts"))
    return found.join(repeated, "digest", "left").where("first is null or row = first").drop("first")


def revealing_terms(found: DataFrame, disclosure: float, least_contexts: int) -> DataFrame:
    """``entity, term`` pairs where the term gives the entity away.

    From ``row, digest, text, base`` rows.  A term reveals an entity if seeing it
    takes away at least the share ``disclosure`` of the entity's information:
    log(p(entity | term) / p(entity)) >= disclosure * -log p(entity).  The
    words of a whole text count, but for those inside its entities.  All counts
    are of distinct texts, so that copies are no evidence, neither for nor
    against; a term needs ``least_contexts`` texts together with the entity, as
    every rare word of a single text would else seem to reveal it.
    """
    found = distinct_texts(found)
    outside = F.lower(blanked(F.col("text"), F.col("base")))
    words = F.array_distinct(F.regexp_extract_all(outside, F.lit(f"({_TERM})")))
    mentions = stored(found.where(F.size("base") > 0).select("row", F.explode(F.array_distinct("base.value")).alias("entity")), "entity-mentions")
    entities = small_side(stored(mentions.groupBy("entity").agg(F.count("*").alias("entity_seen")).where(
        F.col("entity_seen") >= least_contexts), "entities"))
    # A list for each text, so that the texts are not repeated for the join.
    listed = small_side(stored(mentions.join(entities, "entity").groupBy("row").agg(F.collect_list("entity").alias("entities")), "text-entities"))
    pairs = found.join(listed, "row").select("entities", words.alias("words")).select(F.explode("entities").alias("entity"), "words").select(
        "entity", F.explode("words").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_contexts)
    pairs = stored(pairs, "entity-terms")
    # Counted before the join, so that frequent terms do not meet their pairs row by row.
    texts = found.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("term_seen"))
    total = found.count()
    known = -F.ln(F.least(F.col("entity_seen") / float(max(total, 1)), F.lit(0.999)))
    given = F.ln(F.least(F.col("together") / F.col("term_seen"), F.lit(1.0)))
    return pairs.join(entities, "entity").join(texts, "term").where(known + given >= disclosure * known).select("entity", "term")


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, least_contexts: int = 3) -> DataFrame:
    """Personal data of every ``doc_id, text`` row, and the words that would still reveal it.

    Returns ``document`` (a struct of all input columns), ``base`` (the spans
    of ``personal_spans``) and ``terms`` (spans of kind ``term``: all places,
    outside ``base``, of words that by corpus co-occurrence disclose one of the
    document's own entities; see ``revealing_terms``).

    Null texts have no spans; repeated rows each get their row; an empty table
    gives none.
    """
    key = [F.col("document.doc_id").alias("id"), "digest"]
    found = stored(docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(
        personal_spans(F.col("text")), F.array().cast(_SPANS)).alias("base"),
        F.xxhash64("text").alias("digest"), F.monotonically_increasing_id().alias("row")), "personal-spans")
    revealing = revealing_terms(found.select("row", "digest", F.col("document.text").alias("text"), "base"), disclosure, least_contexts)
    entities = found.where(F.size("base") > 0).select(*key, F.explode(F.array_distinct(F.col("base.value"))).alias("entity"))
    terms = entities.join(revealing, "entity").groupBy("id", "digest").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("words"))
    terms = small_side(stored(terms, "document-terms"))
    joined = found.select("document", "base", *key).alias("a").join(
        terms.alias("b"), F.expr("a.id <=> b.id and a.digest = b.digest"), "left").select("document", "base", "words")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("words"), F.lit(r")(?!\p{L})"))
    outside = spans_of(blanked(F.col("document.text"), F.col("base")), "term", pattern)
    return joined.select("document", "base", F.when(F.col("words").isNull(), F.array().cast(_SPANS)).otherwise(outside).alias("terms"))


def _covered(text: Column, spans: Column, mask: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mask(span, at)`` in place of every span, ``at`` being where earlier spans end."""

    def cover_block(so_far: Column, block: Column) -> Column:
        # Offsets count from the block's own part of the text, as finding a place in a long text takes long.
        first = so_far["at"]
        last = F.greatest(first, F.array_max(F.transform(block, lambda span: span["end"])))

        def cover(section: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                gap = F.substring(section, done["at"] - first + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, mask(span, done["at"])).alias("text"))

            return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("text")), step, lambda done: done["text"])

        part = _bound(F.substring(text, first + 1, last - first), cover)
        return F.struct(last.alias("at"), F.concat(so_far["parts"], F.array(part)).alias("parts"))

    rest = lambda end: F.concat(F.array_join(end["parts"], ""), F.substring(text, end["at"] + 1, F.length(text)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    ordered = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return F.when(F.size(spans) > 0, _bound(ordered, lambda found: F.aggregate(_blocks(found), start, cover_block, rest))).otherwise(text)


def blanked(text: Column, spans: Column) -> Column:
    """The text with a bar for every character of a span, so that all else keeps its place."""
    return _covered(text, spans, lambda span, at: F.repeat(F.lit("|"), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0))))


def redacted(text: Column, spans: Column, by_kind: dict[str, str] = MASKS) -> Column:
    """The text with every span replaced by its kind's mask; overlapping spans become one gap."""
    masks = F.create_map(*(F.lit(part) for pair in by_kind.items() for part in pair))
    return _covered(text, spans, lambda span, at: F.when(span["start"] >= at, masks[span["kind"]]).otherwise(""))
