"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (digit counts, check digits) find the clear cases, and all of
these are reported. They miss what runs into its neighbours: a phone number followed by a
card number reads as one long number. So looser generators propose further spans, which
may overlap the others. Boosted trees judge a proposal by its format and context, and a
threshold for each kind selects what is reported. Trees and thresholds come from all
examples.

Nobody has to label anything: proposals that equal a strict match and stand alone are
examples of personal data, those that fail their kind's check or are part of a longer word
are counterexamples, and the rest is judged.

Everything runs in Spark's own functions and its library of learning algorithms; texts are
read once and never shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored

#: The kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone"]

# Each finds the same matches as its plain form, such as [0-9]([ -]?[0-9])+ for cards. What
# can't match is only tried once for each run of characters, so long runs take no longer.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|"
              r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++)"),
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": (r"(?:\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}|"
              r"\([0-9]{3}\)[\x20.-]?[0-9]{3}[\x20.-][0-9]{4})(?![0-9])"),
}
#: Text without this holds no match, so most texts skip most patterns.
NEEDED = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
          "phone": r"\+[0-9]|\([0-9]"}

#: Characters of context on each side, and words that announce personal data there.
CONTEXT = 24
HINTS = r"(?i)phone|tel|mobil|call|fax|card|karte|carte|tarjeta|visa|pay|mail|contact|kontakt|write"
#: Of the proposals that a threshold lets through, this share must be personal data.
PRECISION = 0.98
FEATURES = ["is_email", "is_card", "is_phone", "checked", "length", "digits", "marks", "varied", "after_letter", "before_letter",
            "after_digit", "before_digit", "hinted"]

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _located(text: Column, pattern: str) -> Column:
    """Every match with its place in characters and its context.

    Places follow from the lengths of the matches and of the pieces between them.
    """
    found = F.struct(F.split(text, pattern, -1).alias("pieces"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def spans(f: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def longer(done: Column, i: Column) -> Column:
            piece, value = F.get(f["pieces"], i), F.get(f["values"], i)
            begin = done["at"] + F.length(piece)
            end = begin + F.length(value)
            span = F.struct(begin.alias("start"), end.alias("end"), value.alias("value"),
                            F.right(piece, F.lit(CONTEXT)).alias("before"),
                            F.left(F.get(f["pieces"], i + 1), F.lit(CONTEXT)).alias("after"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        places = F.when(F.size(f["values"]) > 0, F.sequence(F.lit(0), F.size(f["values"]) - 1)).otherwise(
            F.array().cast("array<int>"))
        return F.aggregate(places, start, longer)["spans"]

    return F.get(F.transform(F.array(found), spans), 0)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                        & (part.try_cast("int") <= 255))
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _searched(text: Column, kind: str, pattern: str, keep) -> Column:
    """The matches for which ``keep`` holds, labelled with their kind."""
    matches = F.when(text.rlike(NEEDED[kind]), _located(text, pattern)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return F.transform(F.filter(matches, lambda s: keep(s["value"])), lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), *[s[c].alias(c) for c in ("start", "end", "value", "before", "after")]))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["kind"] == b["kind"]) & (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proposals(found: DataFrame) -> DataFrame:
    """Loose spans with features and ``label``: 1 for examples, 0 for counterexamples, NULL if to be judged.

    Those that overlap a strict match of their kind without equalling it are no proposals.
    """
    rows = found.select("row", "strict", F.explode("loose").alias("s"))
    kind, value = F.col("s.kind"), F.col("s.value")
    equal = F.exists("strict", lambda b: (b["kind"] == F.col("s")["kind"]) & (b["start"] == F.col("s")["start"])
                     & (b["end"] == F.col("s")["end"]))
    taken = F.exists("strict", lambda b: _overlaps(b, F.col("s")))
    fits = F.when(kind == KINDS.index("card"), _valid("card", value)).when(
        kind == KINDS.index("phone"), _valid("phone", value)).otherwise(True)
    digits = _digits(value)
    after_letter, before_letter = F.col("s.before").rlike(r"\p{L}$"), F.col("s.after").rlike(r"^\p{L}")
    label = F.when(~fits | after_letter | before_letter, 0.0).when(equal, 1.0)
    features = {
        "is_email": kind == KINDS.index("email"), "is_card": kind == KINDS.index("card"),
        "is_phone": kind == KINDS.index("phone"), "checked": fits, "length": F.length(value), "digits": F.length(digits),
        "marks": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
        "varied": F.size(F.array_distinct(F.split(digits, ""))),
        "after_letter": after_letter, "before_letter": before_letter,
        "after_digit": F.col("s.before").rlike(r"[0-9][\x20-]?$"), "before_digit": F.col("s.after").rlike(r"^[\x20-]?[0-9]"),
        "hinted": F.concat("s.before", "s.after").rlike(HINTS)}
    return rows.where(equal | ~taken).select(
        "row", kind.alias("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end"),
        label.alias("label"), *[c.cast("double").alias(n) for n, c in features.items()])


def _thresholds(scored: DataFrame) -> dict[int, float]:
    """For each kind the lowest score above which ``PRECISION`` of the labelled proposals are right.

    A row stands for as many proposals as ``times`` says.
    Scores are compared in twentieths; a kind without counterexamples gets a half.
    """
    step = F.floor(F.col("score") * 20).cast("int")
    counts = scored.groupBy("kind", step.alias("step")).agg(
        F.sum(F.col("label") * F.col("times")).alias("right"), F.sum("times").alias("all")).collect()
    chosen = {}
    for kind in range(len(KINDS)):
        right = total = 0
        chosen[kind] = 1.01 if any(r["kind"] == kind for r in counts) else 0.5
        for at in range(20, 9, -1):
            for r in (r for r in counts if (r["kind"], r["step"]) == (kind, at)):
                right, total = right + r["right"], total + r["all"]
            if total and right >= PRECISION * total:
                chosen[kind] = at / 20
    return chosen


def _examples(proposals: DataFrame) -> DataFrame:
    """All labelled proposals, those with equal features as one row with their number as ``times``."""
    return (proposals.where("label IS NOT NULL").groupBy("kind", "label", *FEATURES)
            .agg(F.count(F.lit(1)).cast("double").alias("times")))


def _selected(proposals: DataFrame) -> DataFrame | None:
    """The judged proposals that pass their kind's threshold, or None where nothing can be learned."""
    examples = stored(_examples(proposals))
    if examples.select("label").distinct().count() < 2:
        return None
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="times").fit(vector.transform(examples))

    def scored(rows: DataFrame) -> DataFrame:
        judged = trees.transform(vector.transform(rows))
        return judged.withColumn("score", F.get(vector_to_array("probability"), 1))

    limits = _thresholds(scored(examples))
    limit = F.get(F.array(*[F.lit(limits[k]) for k in range(len(KINDS))]), F.col("kind"))
    return scored(proposals.where("label IS NULL")).where(F.col("score") >= limit)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans``, each with ``kind``, ``start``, ``end`` and ``strict``.

    Places count characters, the end exclusive; spans are in order of start, then kind.
    ``strict`` tells strict matches from proposals that the trees selected. NULL and
    empty texts have no spans; repeated rows are searched each. Where the texts hold no
    examples of both kinds to learn from, only strict matches are reported.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = F.concat(*[_searched(text, k, STRICT[k], lambda v, k=k: _valid(k, v)) for k in KINDS])
    loose = F.concat(*[_searched(text, k, LOOSE[k], lambda v: F.lit(True)) for k in LOOSE])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = stored(texts.select(F.monotonically_increasing_id().alias("row"), "id", strict.alias("strict"),
                                loose.alias("loose")))
    certain = F.transform("strict", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                       s["end"].alias("end"), F.lit(True).alias("strict")))
    selected = _selected(_proposals(found))
    if selected is None:
        spans = found.select("id", certain.alias("spans"))
    else:
        added = selected.groupBy("row").agg(F.collect_list(
            F.struct("start", "kind", "end", F.lit(False).alias("strict"))).alias("added"))
        none = F.array().cast("array<struct<start:int,kind:int,end:int,strict:boolean>>")
        spans = found.join(added, "row", "left").select("id", F.concat(certain, F.coalesce("added", none)).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform(F.array_sort("spans"), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")))
    return spans.select(F.col("id").alias(id_col), ordered.alias("spans"))
