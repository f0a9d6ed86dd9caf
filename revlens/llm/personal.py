"""Personal data in texts: e-mail addresses, network addresses, card and phone numbers.

Strict rules find the certain spans. Wider generators propose further, possibly
overlapping candidates: addresses written out (``name at host dot com``), phone numbers
without a plus sign, numbers grouped in other ways. Boosted trees judge each candidate
by its format and the words around it. They learn from the corpus itself: candidates
that a strict rule confirms against those that none does. The confirmed ones are only
part of all real ones, so each kind has a threshold of its own, calibrated on all its confirmed
candidates that the trees didn't learn from: a further span is added where it scores as high as
all but ``MISSED`` of those.

Repeated rows are searched each by itself. A text is searched whole, in time proportional to its
length and the number of its matches. Null and empty texts have no spans. Positions count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored

#: Strict forms by kind. Possessive quantifiers (++) give the same matches without backtracking.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wider forms that propose candidates of a kind.
WIDE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+(?:@| ?[(\[]at[)\]] ?| at )[A-Za-z0-9-]{2,64}+(?:(?:\.| ?[(\[]dot[)\]] ?| dot )[A-Za-z0-9-]{2,64}+)+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?: ?[.,:] ?[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./_-]?[0-9]{4}){2,3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+|00|\()?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}(?![0-9])",
}
#: What a text must hold for any match, strict and wide; spares most texts the search.
NEEDED = {
    "email": ("@", "(?i)@|dot"),
    "ip": (r"[0-9]\.[0-9]", r"[0-9] ?[.,:] ?[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9]{4}[\x20./_-]?[0-9]{4}"),
    "phone": (r"\+[0-9]", r"[0-9](?:[\x20()./-]{0,2}[0-9]){8}"),
}
#: Words that come before personal data of each kind, in some languages.
HINTS = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|adresse|serveur|servidor)\b",
    "card": r"(?i)\b(card|credit|visa|mastercard|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|telefono|appelez)\b",
}
KINDS = list(STRICT)
MAX_TRAINING = 20_000
MISSED = 0.05
CONTEXT = 24
#: Positions are added up in stretches of so many parts of a text.
STRETCH = 128
#: A private-use character that marks matches; its own occurrences become another one meanwhile.
MARK, OTHER = "", ""


def split_at(text: Column, pattern: str, needed: str) -> Column:
    """The text cut at all matches, from left to right: every second part is a match."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER)), f"({pattern})", f"{MARK}$1{MARK}")
    return F.when(text.rlike(needed), F.split(marked, MARK, -1)).otherwise(F.array().cast("array<string>"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def _begins(parts: Column) -> Column:
    """Where each part begins in the text that the parts make up.

    Lengths are added up within stretches and over whole stretches, as adding them up from the
    beginning for each part would take forever in a text with very many.
    """
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda a, b: a + b)
    count = lambda items: F.ceil(F.size(items) / STRETCH).cast("int")

    def begins(lengths: Column) -> Column:
        stretches = F.transform(
            F.sequence(F.lit(0), F.greatest(count(lengths) - 1, F.lit(0))), lambda i: F.slice(lengths, i * STRETCH + 1, F.lit(STRETCH))
        )

        def within(sums: Column) -> Column:
            starts = F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i)))
            return _let(
                starts,
                lambda at: F.flatten(
                    F.transform(
                        stretches, lambda x, i: F.transform(x, lambda _, j: F.get(at, i) + total(F.slice(x, F.lit(1), j)))
                    )
                ),
            )

        return _let(F.transform(stretches, total), within)

    return _let(F.transform(parts, F.length), begins)


def matches(parts: str) -> Column:
    """``start``, ``end`` and ``value`` of the matches that ``parts`` was cut at, and what stands around them.

    ``before`` holds up to ``CONTEXT`` characters, from no further back than the match before; ``after`` one.
    """
    part = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
    spans = F.transform(
        F.arrays_zip(F.col(parts).alias("value"), _begins(F.col(parts)).alias("start")),
        lambda x, i: F.when(
            i % 2 == 1,
            F.struct(
                x["start"].alias("start"),
                (x["start"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"),
                F.right(F.concat(F.right(part(i - 3), F.lit(CONTEXT)), part(i - 2), F.right(part(i - 1), F.lit(CONTEXT))), F.lit(CONTEXT)).alias("before"),
                F.left(part(i + 1), F.lit(1)).alias("after"),
            ),
        ),
    )
    return F.filter(spans, lambda x: x.isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits' check sum is right: every second one from the right counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda x: F.coalesce(x.try_cast("int"), F.lit(0)))
    weighed = F.transform(each, lambda x, i: F.when(i % 2 == 0, x).otherwise(F.when(x > 4, 2 * x - 9).otherwise(2 * x)))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(
            F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "")),
            lambda x: (F.length(x) <= 3) & (x.try_cast("int") <= 255),
        )
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _strict(number: int, kind: str) -> Column:
    valid = F.filter(matches(f"strict_{kind}"), lambda x: _is_valid(kind, x["value"]))
    return F.transform(valid, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))


def _proposed(number: int, kind: str) -> Column:
    return F.transform(
        matches(f"wide_{kind}"),
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(number).alias("kind"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            x["before"].alias("before"),
            x["after"].alias("after"),
        ),
    )


def search(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict``: the certain spans (``start``, ``kind`` as a number, ``end``) in order, and ``candidates``.

    Candidates also hold their text, the text before and the character after.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = {f"strict_{k}": split_at(F.col("text"), STRICT[k], NEEDED[k][0]) for k in KINDS}
    cuts |= {f"wide_{k}": split_at(F.col("text"), WIDE[k], NEEDED[k][1]) for k in KINDS}
    return docs.withColumns(cuts).select(
        "doc_id",
        F.array_sort(F.concat(*(_strict(i, kind) for i, kind in enumerate(KINDS)))).alias("strict"),
        F.concat(*(_proposed(i, kind) for i, kind in enumerate(KINDS))).alias("candidates"),
    )


def _features() -> dict[str, Column]:
    value, digits = F.col("value"), _digits(F.col("value"))
    hint = reduce(lambda a, b: a | b, [(F.col("kind") == i) & F.col("before").rlike(HINTS[k]) for i, k in enumerate(KINDS)])
    out = {
        **{f"is_{k}": F.col("kind") == i for i, k in enumerate(KINDS)},
        "length": F.length(value),
        "digits": F.length(digits),
        "separators": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
        "kinds_of_separators": F.size(F.array_distinct(F.split(F.regexp_replace(value, "[A-Za-z0-9]", ""), ""))),
        "different_digits": F.size(F.array_distinct(F.split(digits, ""))),
        "leading_zero": digits.startswith("0"),
        "luhn": passes_luhn(digits),
        "spaces": F.length(value) - F.length(F.replace(value, F.lit(" "), F.lit(""))),
        "hint": hint,
        "digits_before": F.col("before").rlike(r"[0-9][^A-Za-z0-9]*$"),
        "mark_before": F.col("before").rlike(r"[:=#(\[]\s*$"),
        "word_after": F.col("after").rlike(r"[\p{L}0-9]"),
    }
    return {k: x.cast("double") for k, x in out.items()}


def likely_spans(found: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """``doc_id``, ``start``, ``kind``, ``end`` of the candidates that the trees accept.

    ``found`` has each text's ``strict`` spans and ``candidates``. At most about
    ``max_training`` candidates, chosen by a hash, train the trees.
    """
    overlaps = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    known = F.exists("strict", lambda x: overlaps(x, F.col("candidate")) & (x["kind"] == F.col("candidate.kind")))
    spans = found.select("doc_id", "strict", F.explode("candidates").alias("candidate")).select(
        "doc_id", known.cast("double").alias("known"), "candidate.*"
    )
    names = list(_features())
    judged = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep").transform(
        spans.withColumns({k: F.coalesce(x, F.lit(0.0)) for k, x in _features().items()})
    )
    part = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(1_000_000))
    counts = {row["known"]: row["count"] for row in judged.groupBy("known").count().collect()}
    if len(counts) < 2:
        return spans.where("false").select("doc_id", "start", "kind", "end")
    chosen = part < int(1_000_000 * min(1, max_training / sum(counts.values())))
    trained = chosen & (F.pmod(F.xxhash64("start", "doc_id"), F.lit(4)) != 0)
    training = stored(judged.where(trained), "candidates")
    if training.select("known").distinct().count() < 2:
        return spans.where("false").select("doc_id", "start", "kind", "end")
    trees = GBTClassifier(labelCol="known", maxIter=10, maxDepth=4, seed=1).fit(training)
    scored = trees.transform(judged.where(~trained | (F.col("known") == 0))).withColumn("score", vector_to_array("probability")[1])
    scored = stored(scored.select("doc_id", "start", "kind", "end", "known", "score"), "scores")
    # A kind without confirmed candidates gets no further ones, as nothing is certain enough.
    least = scored.where("known = 1").groupBy("kind").agg(F.percentile_approx("score", F.lit(MISSED), F.lit(10_000)).alias("least"))
    accepted = scored.where("known = 0").join(least, "kind").where(F.col("score") >= F.greatest("least", F.lit(0.5)))
    return accepted.select("doc_id", "start", "kind", "end")


def find_personal_data(docs: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """``doc_id``, its ``strict`` spans, and ``spans``, those and the likely ones, in order, of every row."""
    found = stored(search(docs), "spans")
    likely = likely_spans(found.where(F.size("candidates") > 0), max_training)
    more = likely.groupBy("doc_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("likely"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = F.array_sort(F.array_distinct(F.concat("strict", F.coalesce("likely", none))))
    return found.join(more, "doc_id", "left").select("doc_id", "strict", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")
