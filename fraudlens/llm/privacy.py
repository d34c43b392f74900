"""Removing personal data, and the words around it that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Each value is a
protected entity. A corpus can reveal one even where it is masked: if a word occurs mostly in
documents with one entity, whoever reads the word learns the entity. The pointwise mutual information of word and
entity measures how much, against the entity's own information content. Words over a threshold are
generalised, and words that occur nowhere else are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read
from fraudlens.session import fresh_path

_LOCAL = "A-Za-z0-9._%+-"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: For each kind: what matches, then what a match must look like and how many digits it has. Possessive
#: repeats and the conditions before a first character only spare retries; they change no match.
KINDS = {
    "email": (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, None),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", rf"^{_PART}(?:\.{_PART}){{3}}$", None),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", None, (16, 19)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", None, (8, 15)),
}
TERM = "term"
#: What every text with personal data has in it. One cheap look spares most texts the patterns above.
_HINT = r"@[A-Za-z0-9-]|\+[0-9]|[0-9](?:[\x20.-]?[0-9]){3}"

#: Different documents in which a word must meet an entity before their relation counts as known, and
#: the share of the entity's information from which on a word discloses it.
SUPPORT, DISCLOSURE = 3, 0.8

_SPANS = "array<struct<start: int, end: int, value: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array in blocks of about the square root of its length.

    Each step of a fold copies what it has built so far. With blocks, that is a block's part, not the whole.
    """
    def cut(items: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(items), length), lambda at: F.slice(items, at, length))

    return _let(items, lambda items: F.when(F.size(items) > 0, cut(items)).otherwise(F.array(items)))


def _matches(text: Column, pattern: Column) -> Column:
    """All matches in order, with code point positions (end exclusive)."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    state, all_state = f"struct<at: int, spans: {_SPANS}>", f"struct<at: int, spans: array<{_SPANS}>>"

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.when(piece["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], span.cast(_SPANS)).alias("spans"))).cast(state)

    def block_step(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("spans")).cast(state)
        return _let(F.aggregate(block, start, step), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["spans"], F.array(new["spans"])).alias("spans")).cast(all_state))

    def spans(found: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans")).cast(all_state)
        return F.when(F.size(found) > 0, F.aggregate(_blocks(pieces), start, block_step, lambda done: F.flatten(done["spans"])))

    return F.coalesce(_let(found, spans), F.array().cast(_SPANS))


def _spans_of(kind: str, text: Column) -> Column:
    pattern, form, digits = KINDS[kind]
    spans = _matches(text, F.lit(pattern))
    if form:
        spans = F.filter(spans, lambda s: F.regexp_like(s["value"], F.lit(form)))
    if digits:
        count = lambda s: F.char_length(F.regexp_replace(s["value"], "[^0-9]", ""))
        spans = F.filter(spans, lambda s: count(s).between(*digits))
    if kind == "card":
        spans = F.filter(spans, lambda s: F.call_function("luhn_check", F.regexp_replace(s["value"], "[^0-9]", "")))
    return spans


def _column(kind: str) -> str:
    return f"{kind}_spans"


def _may_hold(text: str = "text") -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(_HINT)), F.lit(False))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``email_spans``, ``ip_spans``, ``card_spans`` and ``phone_spans`` (start, end, value).

    Positions count code points of the whole ``text``; null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({_column(kind): _spans_of(kind, text) for kind in KINDS})


def _entities() -> Column:
    return F.concat(*map(_column, KINDS))


def _replaced(spans: Column) -> Column:
    """``text`` with the ``mark`` of each span in its place. Where spans overlap, the first one's mark stands for all."""
    state, all_state = "struct<at: int, out: string>", "struct<at: int, out: array<string>>"

    def block_step(done: Column, block: Column) -> Column:
        last = F.greatest(done["at"], F.array_max(block["end"]))

        def step(text: Column) -> Callable[[Column, Column], Column]:
            def add(new: Column, s: Column) -> Column:
                added = F.concat(new["out"], F.substring(text, new["at"] - done["at"] + 1, s["start"] - new["at"]), s["mark"])
                return F.struct(F.greatest(new["at"], s["end"]).alias("at"),
                                F.when(s["start"] >= new["at"], added).otherwise(new["out"]).alias("out")).cast(state)
            return add

        start = F.struct(done["at"].alias("at"), F.lit("").alias("out")).cast(state)
        new = _let(F.substring(F.col("text"), done["at"] + 1, last - done["at"]), lambda text: F.aggregate(block, start, step(text)))
        return _let(new, lambda new: F.struct(new["at"].alias("at"), F.concat(done["out"], F.array(new["out"])).alias("out")).cast(all_state))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")).cast(all_state)
    rest = lambda done: F.substring(F.col("text"), done["at"] + 1, F.char_length("text"))
    marked = lambda spans: F.aggregate(_blocks(spans), start, block_step, lambda done: F.concat(F.array_join(done["out"], ""), rest(done)))
    return _let(F.sort_array(spans), lambda spans: F.when(F.size(spans) > 0, marked(spans)).otherwise(F.col("text")))


def disclosing_terms(docs: DataFrame, found: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """``entity``, ``term`` and ``share``: the words that reveal a protected entity, from counts over all ``docs``.

    ``found`` are those of ``docs`` that can hold personal data, with its spans. ``share`` is the mutual information
    of word and entity in parts of the entity's information content; at 1 the word occurs nowhere
    else. A word meets an entity wherever both stand in one document. Words have three letters at least;
    those inside personal data don't count, as they are masked with it.
    """
    def words(column: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("terms")

    gaps = F.transform(_entities(), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(" ").alias("mark")))
    found = found.select(F.xxhash64("doc_id", "text").alias("doc"), F.array_distinct(_entities()["value"]).alias("entities"),
                         words(_replaced(gaps)))
    named = found.select("doc", F.explode("entities").alias("entity"))
    # A pair is in no more documents than its entity, so rarer entities need no pairs.
    with_entity = (named.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"), F.count_distinct("doc").alias("docs"))
                   .where(F.col("docs") >= support).drop("docs"))
    frequent = named.join(with_entity, "entity").groupBy("doc").agg(F.collect_set("entity").alias("frequent"))
    known = (found.where(F.size("entities") > 0).select("doc", "terms").join(frequent, "doc")
             .select("doc", "frequent", F.explode("terms").alias("term")).select("doc", "term", F.explode("frequent").alias("entity"))
             .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), F.count_distinct("doc").alias("docs"))
             .where(F.col("docs") >= support))
    terms = docs.where(~_may_hold()).select(words(F.col("text"))).union(found.select("terms"))
    with_term = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    counts = known.join(with_entity, "entity").join(with_term, "term").crossJoin(F.broadcast(total))
    # An entity of every document carries no information, so no word discloses it.
    share = 1 + F.try_divide(F.log(F.col("both") / F.col("with_term")), F.log(F.col("total") / F.col("with_entity")))
    return counts.select("entity", "term", share.alias("share")).where(F.col("share") >= disclosure)


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans of each kind, ``term_spans``, and ``sanitised``, the text without them.

    Personal data and disclosing words are replaced by their kind in brackets; words that occur only with
    an entity of the document are removed. Such words inside personal data are masked with it. Where spans
    overlap, the first one's mark stands for all.
    A document without personal data keeps its text as it is. A null text counts as empty in
    the spans and stays null. Repeated rows are treated alike. Columns of these names are replaced.
    """
    spark, none = docs.sparkSession, F.array().cast(_SPANS)
    path = fresh_path(spark, "personal-data")
    find_personal_data(docs.where(_may_hold())).withColumn("_key", F.xxhash64("doc_id", "text")).write.parquet(path)
    found = spark.read.parquet(path)
    clean = docs.where(~_may_hold()).withColumns({**{_column(kind): none for kind in (*KINDS, TERM)}, "sanitised": F.col("text")})
    revealed = (found.select("_key", F.explode(F.array_distinct(_entities()["value"])).alias("entity"))
                .join(disclosing_terms(docs, found), "entity").groupBy("_key", "term").agg(F.max("share").alias("share"))
                .groupBy("_key").agg(F.sort_array(F.collect_list("term")).alias("_terms"),
                                     F.collect_list(F.when(F.col("share") >= 1, F.col("term"))).alias("_only")))
    joined = found.join(revealed, "_key", "left")
    # Terms are letters alone, so they stand for themselves in a pattern.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    apart = lambda s: ~F.exists(_entities(), lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    joined = joined.withColumn(_column(TERM), F.when(F.col("_terms").isNull(), none).otherwise(
        F.filter(_matches(F.col("text"), pattern), apart)))

    def marked(kind: str) -> Column:
        mark = F.lit(f"[{kind.upper()}]")
        return F.transform(_column(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
            F.array_contains("_only", F.lower(s["value"])), "").otherwise(mark).alias("mark")))

    return clean.unionByName(joined.withColumn("sanitised", _replaced(F.concat(*map(marked, (*KINDS, TERM))))).drop("_key", "_terms", "_only"))


def _listed(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, by kind and then by start, joined by commas."""
    def each(kind: str) -> Column:
        return F.transform(_column(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(each, kinds)), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of spans of each kind, a digest of them, and all spans with disclosing words."""
    found = sanitise(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[F.size(_column(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(_listed(*KINDS), 256).alias("base_sha256"), _listed(*KINDS, TERM).alias("spans"))


def replace_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with sanitised texts and the columns they came with; ``n_chars``, where there, is counted anew."""
    found = sanitise(docs)
    new = {"text": F.col("sanitised"), "n_chars": F.char_length("sanitised").cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])
