"""Personal data: known forms, and terms that give away whom a text is about.

Known forms are e-mail and IP addresses, card and phone numbers.  A term that
is no personal data in itself still discloses a person when it hardly occurs
without that person's address or number.  Over the whole corpus the share of
a term's documents in which one such entity stands beside it estimates how surely
the term reveals it.  Terms above a threshold are generalised, those that reveal
the entity almost surely are removed.

Beside means in the same passage or a neighbouring one; a passage is a line, or
some twenty words of a longer one.  Places are summed up and texts are put
together in blocks, so that the work grows with a text's length and not its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import WORD, stored, whole_row, words
from offerline.operators.joins import bounded_broadcast

KINDS = ("email", "ip", "card", "phone")
LOCAL, HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
# Possessive, and started only at the edge of a run or where the last match ended: linear on any text.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9]|[\x20-][0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to have a chance.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
MIN_DOCUMENTS = 3
# Some words of one line; a number in several groups is not cut.
IN_LINE = r"[\x20\x09\x0B-\x0D]*+"
PASSAGE = rf"((?:{WORD}+{IN_LINE}){{1,20}}+(?:[().0-9-](?:{WORD}+)?+{IN_LINE}){{0,20}}+)"
# Spans that are summed up together, and characters of a text that are kept in one string.
BLOCK_SPANS, BLOCK_CHARS = 256, 4096
GENERALISE, REMOVE = 0.5, 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Luhn's checksum: every second digit from the right is doubled."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & _luhn(_digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}
SPANS = "array<struct<start:int,end:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """Walk along ``items`` from place 0; an array of blocks (at, found), the last with the final place.

    ``step(at, item)`` gives a struct of the next place ``at`` and a ``found``
    of type ``kind``.  Lists grow by blocks, since adding to one copies it.
    """
    blocks = f"array<struct<at:int,found:array<{kind}>>>"

    def add(state: Column, item: Column) -> Column:
        return bound(step(state["at"], item), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["found"], F.array(new["found"])).alias("found")
        ))

    def along(items: Column) -> Column:
        block = lambda b: F.slice(items, b * BLOCK_SPANS + 1, F.lit(BLOCK_SPANS))
        start = lambda done: F.struct(
            F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)).alias("at"), F.array().cast(f"array<{kind}>").alias("found")
        )
        numbers = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_SPANS).cast("int"))
        return F.aggregate(numbers, F.array().cast(blocks), lambda done, b: F.concat(
            done, F.array(F.aggregate(block(b), start(done), add))
        ))

    return bound(items, along)


def spans_of(text: Column, pattern: str, hint: Column) -> Column:
    """(start, end, value) of a pattern's matches: gaps and matches alternate, so their lengths give the places.

    Only texts for which ``hint`` holds are searched.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)).alias("match")
    )

    def add(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["gap"])
        end = start + F.length(F.coalesce(pair["match"], F.lit("")))
        return F.struct(end.alias("at"), F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value")).alias("found"))

    found = F.flatten(running(pairs, add, "struct<start:int,end:int,value:string>")["found"])
    return F.when(hint, F.filter(found, lambda s: s["value"].isNotNull())).otherwise(F.array().cast(SPANS))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span (start, end, by) replaced; a span that starts within an earlier one goes with it."""

    def rebuilt(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (F.floor(x / BLOCK_CHARS).cast("int") for x in (start, end))
            near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.when(end > start, F.substring(near, start % BLOCK_CHARS + 1, end - start)).otherwise("")

        def cut(at: Column, s: Column) -> Column:
            piece = F.when(s["start"] >= at, F.concat(between(at, s["start"]), s["by"])).otherwise("")
            return F.struct(F.greatest(at, s["end"]).alias("at"), piece.alias("found"))

        return bound(running(F.sort_array(spans), cut, "string"), lambda done: F.concat(
            F.array_join(F.flatten(done["found"]), ""), between(F.get(done, F.size(done) - 1)["at"], F.length(text))
        ))

    blocks = F.regexp_extract_all(text, F.lit(rf"(?s)(.{{1,{BLOCK_CHARS}}})"), F.lit(1))
    return F.when(F.size(spans) > 0, bound(blocks, rebuilt)).otherwise(text)


def known_spans(df: DataFrame, text: str) -> DataFrame:
    """Add a column of spans for each known kind, leftmost first; matches that fail a check are dropped."""
    t = F.col(text)
    for kind in KINDS:
        hint = t.contains(HINTS[kind]) if HINTS[kind] else None
        maybe = t.rlike("[0-9]") if kind != "email" else F.lit(True)
        found = spans_of(t, PATTERNS[kind], maybe & (hint if hint is not None else F.lit(True)))
        df = df.withColumn(kind, found)
    passing = lambda kind: F.filter(kind, lambda s: VALID[kind](s["value"]))
    return df.withColumns({kind: passing(kind) for kind in KINDS})


def _entities() -> Column:
    return F.array_distinct(F.flatten(F.array(*[F.col(f"{k}.value") for k in KINDS])))


def passages(text: Column) -> Column:
    """The passages of a text that may hold an entity, each (here, around) with its neighbours."""
    def around(all_: Column) -> Column:
        near = F.transform(all_, lambda p, i: F.struct(
            p.alias("here"), F.concat_ws("\n", F.get(all_, i - 1), p, F.get(all_, i + 1)).alias("around")
        ))
        return F.filter(near, lambda p: p["here"].rlike("[0-9@]"))

    return bound(F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(1)), around)


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """``term`` and ``disclosure`` of the terms that reveal an entity.

    ``found`` has ``row`` and ``text`` of the documents that hold any known
    form, ``texts`` the ``text`` of all documents.  A term must stand beside the
    entity in several documents.
    """
    near = known_spans(found.select("row", F.explode(passages(F.col("text"))).alias("p")).select("row", "p.*"), "here")
    bare = F.col("around")
    for pattern in (PATTERNS | {"card": r"(?:[0-9][\x20-]?){12,}[0-9]"}).values():
        bare = F.regexp_replace(bare, pattern, " ")
    beside = near.select("row", "around", F.explode(_entities()).alias("entity")).select(
        "row", "entity", F.explode(F.array_distinct(words(bare))).alias("term")
    )
    together = beside.groupBy("entity", "term").agg(F.count_distinct("row").alias("together")).where(F.col("together") >= MIN_DOCUMENTS)
    together = stored(together, "pii_terms")
    # Hashes keep the broadcast small, however long the terms are.
    candidates = bounded_broadcast(together.select(F.xxhash64("term").alias("hash")).distinct())
    totals = (
        texts.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).withColumn("hash", F.xxhash64("term"))
        .join(candidates, "hash", "left_semi").groupBy("term").agg(F.count("*").alias("total"))
    )
    share = F.least(F.lit(1.0), F.max(F.col("together") / F.col("total")))
    return together.join(totals, "term").groupBy("term").agg(share.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


TERMS = "array<struct<start:int,end:int,value:string,disclosure:double>>"


def find_personal_data(docs: DataFrame, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The row of every document as ``doc``, its ``text`` and all spans found in it.

    A column for each known kind holds its spans (start, end, value) in
    characters, ends exclusive; ``terms`` those of revealing terms, with their
    disclosure, none within a known form.  ``doc`` holds the columns named in
    ``carry``, by default all but the text.  A null or empty text has no spans
    and comes back empty.  Repeated rows count as often as they occur.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rest = docs.select(*[f"`{c}`" for c in (carry or [c for c in docs.columns if c != text_column])])
    rows = docs.select(
        (whole_row(rest) if rest.columns else F.lit(None).cast("string")).alias("doc"), text.alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    spanned = known_spans(rows, "text")
    holding = spanned.where(" or ".join(f"size({k}) > 0" for k in KINDS)).select("row", "text")
    terms = bounded_broadcast(stored(revealing_terms(holding, rows.select("text")), "pii_terms"))
    affected = stored(
        rows.select("row", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(terms, "term").select("row").distinct(),
        "pii_rows",
    )
    # Known forms are blanked out, so that the words left stand apart from them at their old places.
    known = F.flatten(F.array(*[_spans_by(k, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])) for k in KINDS]))
    blanked = known_spans(rows.join(bounded_broadcast(affected), "row", "left_semi"), "text").select("row", replaced(F.col("text"), known).alias("rest"))
    placed = stored(
        blanked.select("row", F.explode(spans_of(F.col("rest"), f"{WORD}+", F.lit(True))).alias("s")).select("row", "s.*")
        .join(terms, F.col("value") == F.col("term"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "value", "disclosure"))).alias("terms")),
        "pii_matches",
    )
    joined = spanned.join(bounded_broadcast(placed), "row", "left").drop("row")
    return joined.withColumn("terms", F.coalesce("terms", F.array().cast(TERMS)))


def _replacement(kind: str) -> Callable[[Column], Column]:
    """What a span is replaced by: the kind's name; for terms their kind of word, or nothing."""
    if kind != "terms":
        return lambda s: F.lit(f"[{kind.upper()}]")
    general = lambda s: F.when(s["value"].rlike("[0-9]"), "[NUMBER]").when(s["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
    return lambda s: F.when(s["disclosure"] >= REMOVE, "").otherwise(general(s))


def _spans_by(kind: str, by: Callable[[Column], Column]) -> Column:
    """A kind's spans as (start, end, by)."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), by(s).alias("by")))


def sanitised_text() -> Column:
    """The text of :func:`find_personal_data`'s rows with every span replaced; overlapping spans become one."""
    return replaced(F.col("text"), F.flatten(F.array(*[_spans_by(kind, _replacement(kind)) for kind in (*KINDS, "terms")])))
