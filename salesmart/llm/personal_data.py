"""Detection of personal data in texts.

Strict patterns find e-mail and IP addresses, card and phone numbers.  Loose
generators propose further, overlapping spans: every word with a digit,
every run of digit groups, and mail addresses, also with "(at)" and "(dot)".
Gradient-boosted trees score these candidates by format and context.  They
learn from the corpus itself: candidates that hold a whole strict match are the
positive examples, those that touch none the negative ones.  What only the
strict patterns ask for, such as the "+" of a phone number, is hidden from the
trees, so data written without it scores alike.  Composed examples join them, so
that any corpus can be learned from.  The threshold is the score
that nearly all held-out positive examples reach, however many candidates pass.

Everything runs as DataFrame expressions and Spark ML; texts are read once.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.spans import beside_known, count_kind, rank_of, scan, written
from salesmart.llm.tables import read_table
from salesmart.operators.materialise import materialise

# A match can start at the end of the previous one or where a run of its characters starts;
# possessive quantifiers keep the time linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = ["email", "ip", "card", "phone"]

NUMBER = r"(?<![0-9])\(?[0-9][0-9()\x20.-]{5,}[0-9]"
DIGIT_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
AT, DOT = r"\x20?[(\[]at[)\]]\x20?", r"(?:\x20?[(\[]dot[)\]]\x20?|\x20\.\x20)"
MAIL = rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|{AT})[A-Za-z0-9-]++(?:(?:\.|{DOT})[A-Za-z0-9-]++)++"
COUNTRY_CODE = r"^[0-9]{1,3}[\x20.-]+"
CUES = r"(?i)(?:phone|tel|call|mobile|fax|card|account|mail|contact|ssn|passport|born)[^A-Za-z]*$"

# About how many different examples of each class the trees are fitted on.
TRAINING_OF_CLASS = 20_000
# Composed examples (what stands before, what is found) that every corpus is learned with, so that
# one without known personal data is searched alike.  "{}" stands for two digits.
COMPOSED_COUNT = 100
COMPOSED = {
    1.0: [("call ", "(7{}) 555-{}{}"), ("or ", "7{}-555-{}{}"), ("tel. ", "1{} {} {} {}"), ("mail ", "n{}.x@mail{}.example.org"),
          ("at ", "b{} (at) mail{} (dot) example (dot) org"), ("card ", "4{}1 {}{} {}{} {}{}"), ("from ", "1{}.1{}.{}.{}")],
    0.0: [("in ", "19{}"), ("of ", "20{}-{}-{}"), ("version ", "{}.{}"), ("for ", "${}.{}"), ("chapter ", "{}"),
          ("the ", "{}th"), ("about ", "{},{}0,000"), ("at ", "{}:{}"), ("pages ", "1{}-2{}"), ("x", "{}x{}")],
}
# Share of the held-out positive examples that the threshold keeps.
KEPT_SHARE = 0.95


# Pattern of each kind and a pattern without which a text has no match.
STRICT = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, "[0-9]"), "phone": (PHONE, r"\+")}
LOOSE = {"number": (NUMBER, "[0-9]"), "word": (DIGIT_WORD, "[0-9]"), "mail": (MAIL, r"@|[(\[]at[)\]]")}


def is_valid() -> Column:
    """Whether a match of a strict pattern passes the check of its kind."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.col("found").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(F.col("kind") == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind") == "phone", F.length(digits).between(8, 15)).otherwise(False))


def _with_features(candidates: DataFrame) -> DataFrame:
    """Adds ``features``: format and context of the candidate in ``found`` and ``before``."""
    found, before = F.regexp_replace(F.regexp_replace("found", AT, "@"), DOT, "."), F.col("before")
    count = lambda pattern: F.length(found) - F.length(F.regexp_replace(found, pattern, ""))
    features = {
        "length": F.length(found), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "dots": count(r"\."), "dashes": count("-"), "spaces": count(" "), "brackets": count(r"[()\[\]]"),
        "at_signs": count("@"),
        "groups": F.size(F.split(found, "[^0-9]+")), "longest_group": F.array_max(F.transform(
            F.split(found, "[^0-9]+"), lambda g: F.length(g))),
        "after_cue": before.rlike(CUES).cast("int"), "after_equals": before.rlike(r"[=:]\W*$").cast("int"),
        "after_space": before.rlike(r"(?:^|\s)\+?$").cast("int"),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        candidates.withColumns(features)).drop(*features)


def _composed(spark: SparkSession) -> DataFrame:
    """The composed examples as (found, before, label), each with many different digits."""
    forms = spark.createDataFrame(
        [(label, before, form.replace("{}", "%02d")) for label, parts in COMPOSED.items() for before, form in parts],
        "label double, before string, form string")
    digits = ", ".join(f"pmod(xxhash64(i, form, {at}), 100)" for at in range(7))
    return forms.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(COMPOSED_COUNT)))).select(
        F.expr(f"printf(form, {digits})").alias("found"), "before", "label")


def _examples(candidates: DataFrame) -> DataFrame:
    """Different (found, before, label), with a hash that deals them to the uses ``held_out`` and ``draw``.

    International phone numbers also serve without their country code.
    """
    examples = candidates.where("holds or not touches").select("found", "before", F.col("holds").cast("double").alias("label"))
    national = examples.where((F.col("label") == 1) & F.col("before").endswith("+") & F.col("found").rlike(COUNTRY_CODE))
    return examples.unionByName(national.withColumn("found", F.regexp_replace("found", COUNTRY_CODE, ""))
                              ).unionByName(_composed(candidates.sparkSession)).distinct().withColumns({
        "held_out": F.pmod(F.xxhash64("found", "before"), F.lit(4)) == 0,
        "draw": F.pmod(F.xxhash64("before", "found"), F.lit(2 ** 30)) / 2 ** 30})


def _fit(candidates: DataFrame) -> tuple[GBTClassificationModel, float]:
    """Trees and the calibrated threshold.

    The trees are fitted on a bounded share of each class, drawn by hash from all
    rows; the threshold is taken from all held-out positive examples.
    """
    examples = materialise(_examples(candidates), "personal-data-examples")
    sizes = dict(examples.where("not held_out").groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, TRAINING_OF_CLASS / sizes[1.0]).otherwise(TRAINING_OF_CLASS / sizes[0.0])
    sample = materialise(_with_features(examples.where(~F.col("held_out") & (F.col("draw") < share))), "personal-data-training")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(sample)
    return model, _threshold(model, _with_features(examples.where("held_out and label = 1")))


def _threshold(model: GBTClassificationModel, positives: DataFrame) -> float:
    """The score that ``KEPT_SHARE`` of the positive examples reach."""
    scores = model.transform(positives).select(vector_to_array("probability")[1].alias("score"))
    return scores.agg(F.percentile_approx("score", 1 - KEPT_SHARE)).first()[0]


def _best_of_overlapping(scored: DataFrame) -> DataFrame:
    """Of each chain of overlapping spans in a row the one with the highest score; of equal ones the longest."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("start") < reached, F.lit(False)), 0).otherwise(1)
    chained = scored.withColumn("begins", begins).withColumn("chain", F.sum("begins").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = F.max(F.struct("score", (F.col("end") - F.col("start")).alias("length"), "start", "end"))
    return chained.groupBy("row", "chain").agg(best.alias("best")).select("row", "best.start", "best.end")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Strict and added spans per row: ``strict`` and ``spans`` list (rank, start, kind, end) in order.

    A row without spans has NULL lists.  NULL counts as an empty text; repeated
    rows are each searched; an empty table gives an empty result; other columns
    are ignored.  Added spans touch neither strict ones nor each other.
    """
    rows, matches = scan(docs, id_column, text_column, STRICT | LOOSE)
    span = F.struct(rank_of(KINDS).alias("rank"), "start", "kind", "end")
    known = matches.where(is_valid())
    strict = known.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("strict"))
    candidates = beside_known(
        matches.where(F.col("kind").isin(*LOOSE)).select("row", "start", "end", "found", "before"), known)
    model, threshold = _fit(candidates)
    scored = (model.transform(_with_features(candidates.where("not touches")))
              .select("row", "start", "end", vector_to_array("probability")[1].alias("score"))
              .where(F.col("score") >= threshold))
    other = F.struct(F.lit(len(KINDS)).alias("rank"), "start", F.lit("other").alias("kind"), "end")
    added = _best_of_overlapping(scored).groupBy("row").agg(F.array_sort(F.collect_set(other)).alias("added"))
    return rows.join(strict, "row", "left").join(added, "row", "left").select("doc_id", "strict", F.coalesce(
        F.concat("strict", "added"), "strict", "added").alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document of ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[count_kind("strict", kind) for kind in KINDS],
                        F.sha2(written(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
