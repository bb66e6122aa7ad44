"""Personal data in documents: find it, find what gives it away, and sanitise texts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked. A word next to such an entity can reveal it as well: if a
nickname hardly occurs except beside one phone number, hiding the number alone
protects little. Disclosure is measured by co-occurrence over the corpus, as
pointwise mutual information relative to the information content of the
entity: 1 means that the word occurs only beside it. Words above a threshold
are generalised, and removed above a higher one, wherever they stand in a text
that holds the entity. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.spans import bind, cut, match_spans, no_spans, replace_spans, scan, wide
from sluice.llm.tables import corpus_table, stored

#: Patterns by kind. Quantifiers that need no backtracking are possessive, and matches start
#: where a run of characters starts or the last match ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Shorter words are not judged, unless they have this many bytes: two Chinese characters can be a name.
WORD_LENGTH, WORD_BYTES = 3, 6
#: Stands for every word character of an entity while words are searched outside entities.
HIDDEN = "\uE000"

#: Characters read on each side of an entity.
CONTEXT_CHARS = 60
#: Unseen texts that hold a word without the entity, added to the counted ones: little evidence weighs less.
UNSEEN = 0.5
GENERALISE, REMOVE = 0.8, 0.95

_SPAN = "start: int, rank: int, end: int, kind: string, value: string"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Sum of digits, every second one from the right doubled (less 9 if over 9), is a multiple of ten."""
    def part(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.char_length(digits)), part), F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(BYTE_PARTS),
    "card": lambda value: F.when(F.char_length(_digits(value)).between(14, 19), _passes_luhn(_digits(value)))
    .otherwise(False),
    "phone": lambda value: F.char_length(_digits(value)).between(10, 15),
}


def _entities(text: Column, has_digit: Column) -> Column:
    """Checked matches of all kinds by start, then in the order of PATTERNS."""
    def spans(rank: int, kind: str) -> Column:
        possible = {"email": text.contains("@"), "phone": has_digit & text.contains("+"),
                    "ip": has_digit & text.contains(".")}.get(kind, has_digit)
        found = F.filter(match_spans(text, PATTERNS[kind]), lambda s: _VALID[kind](s["value"]))
        return F.when(possible, F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value")))).otherwise(no_spans(_SPAN))

    return F.array_sort(F.concat(*(spans(rank, kind) for rank, kind in enumerate(PATTERNS))))


def with_entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``entities``, the checked matches in each text; null and empty texts have none."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return (docs.withColumn("__text", text).withColumn("__digit", F.col("__text").rlike("[0-9]"))
            .withColumn("entities", _entities(F.col("__text"), F.col("__digit"))).drop("__text", "__digit"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Identifies a row by id and text in 96 bits; equal rows share it and get equal results."""
    columns = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))


def _spellings(text: Column) -> Column:
    """Distinct words of a text as written."""
    return F.filter(F.array_distinct(F.split(text, WORD_GAP)), 
                    lambda w: (F.char_length(w) >= WORD_LENGTH) | (F.octet_length(w) >= WORD_BYTES))


def _terms(text: Column) -> Column:
    """Distinct words of a text in lower case."""
    return F.array_distinct(F.transform(_spellings(text), F.lower))


def _contexts(text: Column) -> Column:
    """Words beside each entity, without those that the edge of the context cuts, as ``word entity``: one array per row."""
    def beside(characters: Column, entity: Column) -> Column:
        # One more character on each side tells whether the outermost word is whole.
        left = F.greatest(entity["start"] - CONTEXT_CHARS - 1, F.lit(0))
        right = entity["end"] + CONTEXT_CHARS + 1
        before, after = cut(characters, left, entity["start"]), cut(characters, entity["end"], right)
        before = F.when(left > 0, F.regexp_replace(before, f"^{WORD_CHARACTER}+", "")).otherwise(before)
        after = F.when(right * 4 < F.length(characters), F.regexp_replace(after, f"{WORD_CHARACTER}+$", "")).otherwise(after)
        return F.transform(_terms(F.concat_ws(" ", before, after)), lambda term: F.concat(
            term, F.lit(" "), F.lower(entity["value"])))

    return F.array_distinct(bind(wide(text), lambda characters: F.flatten(
        F.transform("entities", lambda entity: beside(characters, entity)))))


def disclosing_terms(docs: DataFrame, contexts: DataFrame, text_col: str = "text") -> DataFrame:
    """Entity and term pairs with their ``disclosure`` of at least GENERALISE.

    ``contexts`` has one row per ``entity``, ``term`` beside it and ``source``, the hash of the text. All counts are of
    distinct texts, so copies of a document change nothing. The number of texts
    that hold a term, over the whole corpus, is smoothed by UNSEEN, so that
    entities seen once or twice are judged as well.
    """
    beside = contexts.groupBy("entity", "term").agg(F.count_distinct("source").alias("together"))
    entities = contexts.groupBy("entity").agg(F.count_distinct("source").alias("entity_texts"))
    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).distinct()
    terms = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    total = docs.agg(F.count_distinct(F.xxhash64(F.col(f"`{text_col}`").cast("string"))).alias("total"))
    surprise = F.log(F.greatest((F.col("texts") + UNSEEN) / F.col("together"), F.lit(1.0)))
    information = F.log(F.col("total") / F.col("entity_texts") + 1)
    return (beside.join(entities, "entity").join(terms, "term").join(F.broadcast(total))
            .select("entity", "term", (1 - surprise / information).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE))


def _terms_by_row(holding: DataFrame, disclosing: DataFrame) -> DataFrame:
    """For each ``key`` the words, as written in its text, that disclose an entity of the same text."""
    held = holding.select("key", F.explode(F.transform("entities", lambda s: F.lower(s["value"]))).alias("entity")).distinct()
    words = holding.select("key", F.explode(_spellings(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
    return (words.join(disclosing, "term").join(held, ["key", "entity"])
            .groupBy("key", "word").agg(F.max("disclosure").alias("disclosure"))
            .groupBy("key").agg(F.collect_list(F.struct("word", "disclosure")).alias("words")))


def _places(text: Column, words: Column) -> Column:
    """Every occurrence of the words outside entities, with its disclosure.

    All words of the text are sorted together with the wanted ones, each of which comes just before its occurrences.
    """
    outside = replace_spans(text, F.col("entities"), lambda span, value, fresh: F.regexp_replace(value, WORD_CHARACTER, HIDDEN))
    row = lambda word, start, end, disclosure: F.struct(
        word.alias("word"), start.alias("start"), end.alias("end"), disclosure.cast("double").alias("disclosure"))
    together = F.array_sort(F.concat(
        F.transform(words, lambda w: row(w["word"], F.lit(-1), F.lit(-1), w["disclosure"])),
        F.transform(match_spans(outside, f"{WORD_CHARACTER}+"), lambda w: row(w["value"], w["start"], w["end"], F.lit(None)))))
    found = scan(together, row(F.lit(""), F.lit(-1), F.lit(-1), F.lit(0.0)),
                 lambda wanted, w: F.when(w["start"] < 0, w).otherwise(wanted),
                 lambda wanted, w: F.when((w["start"] >= 0) & (w["word"] == wanted["word"]), F.struct(
                     w["start"].alias("start"), w["end"].alias("end"), wanted["disclosure"].alias("disclosure"))),
                 "struct<start: int, end: int, disclosure: double>")
    return F.array_sort(F.filter(found, lambda w: w.isNotNull()))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``key``, ``entities`` and ``terms``, the words that give entities away.

    Terms have a place and a ``disclosure``; all their occurrences in a text
    that holds the entity are found. Null and empty texts have neither.
    Repeated rows are reported as often as they occur.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    some = F.size("entities") > 0
    found = stored(with_entities(source).select(
        "id", "entities", F.when(some, _row_key("id", "text")).alias("key"), F.when(some, F.col("text")).alias("text"),
        F.when(some, _contexts(F.col("text"))).alias("contexts")), "entities")
    holding = found.where("key is not null")
    contexts = holding.select(F.xxhash64("text").alias("source"), F.explode("contexts").alias("pair")).select(
        "source", F.substring_index("pair", " ", 1).alias("term"), F.expr("substring(pair, instr(pair, ' ') + 1)").alias("entity"))
    terms = _terms_by_row(holding, disclosing_terms(source, contexts))
    none = no_spans("start: int, end: int, disclosure: double")
    places = F.when(F.col("words").isNotNull(), _places(F.col("text"), F.col("words"))).otherwise(none)
    return (holding.join(terms, "key", "left").select(F.col("id").alias(id_col), "key", "entities", places.alias("terms"))
            .union(found.where("key is null").select("id", "key", "entities", none)))


def sanitise(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with the same columns, personal data in ``text_col`` replaced.

    Entities become their kind in brackets; disclosing words become ``[TERM]``
    or, from a disclosure of REMOVE on, go. Where replacements overlap, the
    first one stands for all. Texts without findings, nulls included, stay.
    """
    found = find_personal_data(docs, id_col=id_col, text_col=text_col).where("key is not null")
    label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    cuts = F.array_sort(F.concat(
        F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label(s).alias("label"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
            s["disclosure"] >= REMOVE, "").otherwise("[TERM]").alias("label")))))
    cuts = found.select(F.col("key").alias("__key"), cuts.alias("__cuts")).dropDuplicates(["__key"])
    text = F.col(f"`{text_col}`")

    clean = replace_spans(text, F.col("__cuts"), lambda span, value, fresh: F.when(fresh, span["label"]).otherwise(""))
    return (docs.withColumn("__key", _row_key(id_col, text_col)).join(cuts, "__key", "left")
            .withColumn(text_col, F.when(F.col("__cuts").isNotNull(), clean).otherwise(text))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities by kind and all found ranges of every document.

    A range reads ``kind:start:end``; ``base_sha256`` digests those of entities.
    """
    found = find_personal_data(corpus_table(spark, data_dir, "documents"))
    place = lambda s, kind: F.concat_ws(":", kind, s["start"].cast("string"), s["end"].cast("string"))
    base = F.transform("entities", lambda s: place(s, s["kind"]))
    every = F.transform(F.array_sort(F.concat(
        F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
                                                   s["kind"].alias("kind"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"),
                                                s["end"].alias("end"), F.lit("term").alias("kind"))))),
        lambda s: place(s, s["kind"]))
    counts = [F.size(F.filter("entities", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(every, ",").alias("spans"))


def _of_kind(kind: str):
    return lambda s: s["kind"] == kind
