"""Find personal data, and the terms in the same text that give it away.

Four kinds of personal data are found by their form: e-mail addresses, IP addresses, payment card numbers
and phone numbers. Blanking these is not enough when other words of the text name the same person. How much a
term tells about an entity is measured over whole texts of the corpus: the pointwise mutual information
between "the text has the term" and "the text has the entity", as a share of the entity's own information.
The share is smoothed, so that the fewer texts have both, the closer their bond must be. A term that reaches
the threshold is itself personal data wherever it stands in a text with that entity.

All of it runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.matches import find_all
from runledger.llm.texts import written

#: In the order in which kinds at the same place are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
_LOCAL = "[A-Za-z0-9._%+-]"
#: Each pattern starts where a run of its characters starts, or where the last match ended, and keeps what it
#: has read, so that long runs take linear time.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"
_IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})?(?:\.|$)){4}$"

#: Texts without the term that are added to those where it stands with an entity.
SMOOTHING = 0.4

SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _spans(matches: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), m["value"].alias("value"))
    )


def personal_data(text: Column) -> Column:
    """The personal data of a text as an array of start, rank of the kind, exclusive end and value."""
    phone_digits = lambda m: F.length(_digits(m["value"])).between(9, 15)
    return F.array_sort(
        F.concat(
            _spans(find_all(text, EMAIL), "email"),
            _spans(F.filter(find_all(text, IP), lambda m: m["value"].rlike(_IP_PARTS)), "ip"),
            _spans(F.filter(find_all(text, CARD), lambda m: _passes_luhn(_digits(m["value"]))), "card"),
            _spans(F.filter(find_all(text, PHONE), phone_digits), "phone"),
        )
    )


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def _telling_terms(spark: SparkSession, docs: DataFrame, holders: DataFrame, entities: DataFrame, least_share: float) -> DataFrame:
    """``(entity, term)`` where the term gives away at least ``least_share`` of the entity's information.

    The smoothed share is at most ``trust`` of the number of texts with both, so what cannot reach the
    threshold is left out before words are joined. All counts are of distinct texts, so copies change nothing.
    """
    trust = lambda n: F.col(n) / (F.col(n) + SMOOTHING)
    known = entities.groupBy("entity").agg(F.count("*").alias("n_entity")).where(trust("n_entity") >= least_share)
    words = holders.select("text_key", _words(F.col("text")).alias("words")).dropDuplicates(["text_key"])
    together = entities.join(known, "entity").join(words, "text_key").select("entity", "n_entity", F.explode("words").alias("term"))
    together = together.where(F.length("term") >= 3).groupBy("entity", "n_entity", "term").agg(F.count("*").alias("n_both"))
    together = written(spark, together.where(trust("n_both") >= least_share), "disclosure")
    distinct = docs.where(F.col("text").isNotNull()).select("text_key", "text").dropDuplicates(["text_key"])
    common = distinct.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(float(max(distinct.select("text_key").count(), 2)))
    information = F.log2(total / F.col("n_entity"))
    shared = F.log2(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    told = together.join(common, "term").where((information > 0) & (trust("n_both") * shared >= least_share * information))
    return told.select("entity", "term")


def find_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_share: float = 0.8,
) -> tuple[DataFrame, DataFrame]:
    """Personal data by form for each document, and the terms that give it away.

    The first result has ``(id, text_key, spans)`` for every row of ``docs``. The second has ``(id, text_key,
    terms)`` for documents with terms that tell about one of their entities, with all places of these terms.
    ``text_key`` is a hash of the text; with the id it finds a document again, null ids and repeated rows
    included.

    Null and empty texts have no spans, and empty tables give empty results.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    found = keyed.withColumn("spans", personal_data(F.col("text")))
    holders = written(spark, found.where(F.size("spans") > 0).dropDuplicates(["id", "text_key"]), "disclosure")
    entities = holders.select("text_key", F.explode("spans.value").alias("entity"))
    entities = entities.select("text_key", F.lower("entity").alias("entity")).distinct()
    telling = _telling_terms(spark, keyed, holders, entities, least_share)
    told = entities.join(telling, "entity").groupBy("text_key").agg(F.collect_set("term").alias("told"))

    def gives_away(m: Column) -> Column:
        inside = F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return F.array_contains("told", F.lower(m["value"])) & ~inside

    places = _spans(find_all(F.col("text"), TERM, gives_away), "term")
    terms = holders.join(told, "text_key").select("id", "text_key", places.alias("terms")).where(F.size("terms") > 0)
    return found.select("id", "text_key", "spans"), written(spark, terms, "disclosure")


def all_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``docs`` with ``terms`` of the same id and text added to ``spans``, in order of their places."""
    extra = terms.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("terms").alias("_terms"))
    joined = docs.join(extra, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    spans = F.array_sort(F.concat("spans", F.coalesce("_terms", F.array().cast(SPANS))))
    return joined.withColumn("spans", spans).drop("_id", "_key", "_terms")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``<EMAIL>`` in place of each span; of spans that overlap, the first counts."""
    marks = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def add(done: Column, s: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(marks, s["rank"]))
        more = F.struct(s["end"].alias("at"), F.concat(done["parts"], F.array(part)).alias("parts"))
        inside = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))
        return F.when(s["start"] >= done["at"], more).otherwise(inside)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def remove_personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and telling terms replaced by marks; all rows and other columns stay."""
    _, terms = find_personal_data(spark, docs, id_col, text_col, **options)
    packed = docs.select(F.struct("*").alias("row"))
    text = F.col("row").getField(text_col)
    keyed = packed.select("row", F.col("row").getField(id_col).alias("id"), F.xxhash64(text).alias("text_key"), personal_data(text).alias("spans"))
    done = all_spans(keyed, terms).select("row", redact(text, F.col("spans")).alias("clean"))
    return done.select(*[F.col("clean" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])
