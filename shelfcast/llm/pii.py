"""Personal data in documents: fixed patterns plus a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that follow fixed
patterns are always reported.  Looser candidates (spelled-out addresses, bare
phone numbers, full names) are judged by a model nobody had to label data for:

1. labelers vote on every candidate, fixed-pattern ones included: its form, a
   gazetteer, cue words before it, and words that speak against it;
2. expectation-maximisation over the counts of vote patterns (at most
   2 ** labelers rows) estimates how reliable each labeler is;
3. the resulting probabilities are the soft labels of a naive Bayes span
   classifier over the candidate's shape and context, which decides.

Defined results for odd input: a null text is an empty text and has no spans;
repeated rows give repeated results; an empty table gives an empty result;
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import count_kind, digest, join_spans, let, lower_ascii, matches
from shelfcast.session import cut_lineage

# Kinds in the order in which spans with equal starts are listed.
FIXED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("address", "number", "person")

GIVEN_NAMES = (
    "Alice", "Ana", "Anna", "Antonio", "Carlos", "Carmen", "Charles", "David", "Elena", "Emma", "Hans", "Isabel", "James",
    "Jean", "John", "Jorge", "Jose", "Juan", "Julia", "Karl", "Klaus", "Laura", "Linda", "Louis", "Lucia", "Luis", "Maria",
    "Marie", "Mark", "Mary", "Michael", "Miguel", "Olivia", "Paul", "Pedro", "Peter", "Pierre", "Robert", "Sarah", "Sofia",
    "Sophie", "Susan", "Thomas", "William")
# Accented letters and the plain ones that the given names are listed with.
ACCENTS = ("áàâäãéèêëíìîïóòôöõúùûüñçÁÉÍÓÚ", "aaaaaeeeeiiiiooooouuuuncAEIOU")
TOP_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
CUES = r"\b(call|phone|tel|telephone|mobile|fax|mail|email|contact|reach|write to|name is|named|mr|mrs|ms|dr|signed|regards)\b"
COUNTER_CUES = r"\b(order|invoice|id|isbn|version|total|serial|part|number of|code|page|sum)\b"

CONTEXT = 30
BUCKETS = 1024
EM_ROUNDS = 30
ACCEPT = 0.9


def kept_matches(kind: str, text: Column, pattern: str, needs: Column, valid) -> Column:
    """Valid matches of one kind; texts for which ``needs`` is false aren't searched."""
    found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"),
                                                  m["value"].alias("value")))
    return F.when(needs, spans).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_spans(text: Column) -> dict[str, Column]:
    """Spans of the four fixed kinds.

    Lookbehinds stop a search from starting again inside a run it has already
    refused, and possessive quantifiers never back up, so that a text of one
    endless run takes linear time.
    """
    email = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    return {
        "email": kept_matches("email", text, email, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        "ip": kept_matches("ip", text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", F.rlike(text, F.lit(r"[0-9]\.[0-9]")),
                           lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
                           & F.forall(F.split(v, r"\."), lambda p: F.right(p, F.lit(3)).cast("int") <= 255)),
        "card": kept_matches("card", text, r"[0-9](?:[\x20-]?[0-9])++", F.rlike(text, F.lit("[0-9](?:[ -]?[0-9]){13}")),
                             lambda v: F.length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v))),
        "phone": kept_matches("phone", text, r"\+[0-9][\x20().0-9-]+[0-9]", F.contains(text, F.lit("+")),
                              lambda v: F.length(digits(v)).between(10, 15)),
    }


def candidates(text: Column) -> Column:
    """Spans that may be personal data beyond the fixed patterns."""
    any_value = lambda v: F.lit(True)
    name = r"\p{Lu}[\p{Ll}\p{M}]++"
    at = F.rlike(text, F.lit(r"[(\[]at[)\]]"))
    return F.concat(
        kept_matches("address", text, r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++", at, any_value),
        kept_matches("number", text, r"(?<![A-Za-z0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9])",
                     F.rlike(text, F.lit("[0-9]{3}[ .-][0-9]{4}")), any_value),
        # A capitalised cue word, as in "Contact Ana Ruiz", is not part of the name.
        kept_matches("person", text, rf"(?<![\p{{L}}\p{{M}}\p{{N}}_])(?!(?i:{CUES})){name} {name}(?![\p{{L}}\p{{M}}\p{{N}}_])", F.lit(True), any_value))


def with_evidence(text: Column, spans: Column) -> Column:
    """Adds to each span the labelers' votes (0 or 1) and the buckets of its features."""

    def evidence(s: Column) -> Column:
        before = lower_ascii(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))))
        value = s["value"]
        in_lists = F.translate(F.split(value, " ")[0], *ACCENTS).isin(*GIVEN_NAMES) | F.regexp_extract(lower_ascii(value), "([a-z]+)$", 1).isin(*TOP_DOMAINS)
        votes = (s["kind"] != "person", in_lists, F.rlike(before, F.lit(CUES)), ~F.rlike(before, F.lit(COUNTER_CUES)))
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"[\p{Ll}\p{M}]+", "a"), r"\p{Lu}+", "A"), "[0-9]", "9")
        # All names have one shape; as a feature it would count their kind twice.
        features = (s["kind"], F.when(s["kind"] != "person", F.concat(F.lit("shape "), shape)), F.concat(F.lit("listed "), in_lists.cast("string")),
                    F.concat(F.lit("after "), F.regexp_extract(before, r"([^ ]+)[^a-z]*$", 1)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                        F.array(*[v.cast("int") for v in votes]).alias("votes"),
                        F.transform(F.array_compact(F.array(*features)), lambda f: F.pmod(F.xxhash64(f), F.lit(BUCKETS)).cast("int")).alias("features"))

    return F.transform(spans, evidence)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def chance(votes: Column, model: Column) -> Column:
    """Probability that a candidate with these votes is personal data."""

    def agreement(rates: Column) -> Column:
        return F.aggregate(F.zip_with(votes, rates, lambda v, r: F.when(v == 1, r).otherwise(1 - r)), F.lit(1.0), lambda a, x: a * x)

    yes, no = agreement(model["hit"]) * model["prior"], agreement(model["alarm"]) * (1 - model["prior"])
    return yes / (yes + no)


def labeler_reliability(spans: DataFrame) -> DataFrame:
    """One row: prior and, per labeler, its hit and false-alarm rates, by expectation-maximisation.

    Pseudo-counts keep every labeler better than chance, which also fixes
    which of the two classes is "personal data".
    """
    patterns = spans.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    table = patterns.agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("p"))  # 16 rows at most

    def step(model: Column) -> Column:
        weighed = F.transform("p", lambda p: F.struct(p["votes"].alias("votes"), (p["n"] * chance(p["votes"], model)).alias("yes"),
                                                      p["n"].alias("n")))

        def rates(w: Column, weight, prior: float) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda j: (
                total(F.transform(w, lambda x: weight(x) * F.get(x["votes"], j))) + 20 * prior) / (total(F.transform(w, weight)) + 20))

        return let(weighed, lambda w: F.struct(
            ((total(F.transform(w, lambda x: x["yes"])) + 1) / (total(F.transform(w, lambda x: x["n"])) + 2)).alias("prior"),
            rates(w, lambda x: x["yes"], 0.8).alias("hit"), rates(w, lambda x: x["n"] - x["yes"], 0.3).alias("alarm")))

    start = F.struct(F.lit(0.5).alias("prior"), F.array(*[F.lit(0.8)] * 4).alias("hit"), F.array(*[F.lit(0.3)] * 4).alias("alarm"))
    return table.select(F.aggregate(F.sequence(F.lit(1), F.lit(EM_ROUNDS)), start, lambda m, _: step(m)).alias("model"))


def span_classifier(spans: DataFrame, reliability: DataFrame) -> DataFrame:
    """One row: ``bias`` and the log-odds ``weights`` of the feature buckets, trained on all candidates."""
    soft = spans.join(F.broadcast(reliability)).select("features", chance(F.col("votes"), F.col("model")).alias("yes"))
    sums = soft.select(F.explode("features").alias("bucket"), "yes").groupBy("bucket").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no"))
    by_class = soft.agg((F.sum("yes") + 1).alias("all_yes"), (F.sum(1 - F.col("yes")) + 1).alias("all_no"))
    odds = F.ln((F.col("yes") + 0.1) / F.col("all_yes")) - F.ln((F.col("no") + 0.1) / F.col("all_no"))
    known = F.map_from_entries(F.collect_list(F.struct("bucket", odds.alias("w"))))
    return (sums.join(F.broadcast(by_class))  # at most 1,024 buckets
            .agg(known.alias("known"), F.first(F.ln(F.col("all_yes") / F.col("all_no"))).alias("bias"))
            .select("bias", F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.coalesce(F.col("known")[b], F.lit(0.0))).alias("weights")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the fixed ``base`` spans and all ``spans`` of every document, each sorted by start and kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    fixed = fixed_spans(text)
    drop_value = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    found = cut_lineage(docs.select(  # positions only; the texts are read once
        "doc_id", let(F.concat(*fixed.values()), lambda f: F.struct(drop_value(f).alias("base"), with_evidence(text, f).alias("sure"))).alias("f"),
        with_evidence(text, candidates(text)).alias("maybe")))
    seen = found.select(F.explode(F.concat("f.sure", "maybe")).alias("s")).select("s.votes", "s.features")
    model = span_classifier(seen, labeler_reliability(seen))

    def accepted(s: Column) -> Column:
        score = F.col("bias") + total(F.transform(s["features"], lambda b: F.get("weights", b)))
        apart = ~F.exists("f.base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return apart & (1 / (1 + F.exp(-score)) >= ACCEPT)

    return found.join(F.broadcast(model), how="left").select(
        "doc_id", F.col("f.base").alias("base"), F.concat("f.base", drop_value(F.filter("maybe", accepted))).alias("spans"))


def personal_data_at(spark: SparkSession, root: str) -> DataFrame:
    """Counts, span digest and spans of personal data for every document of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{k}") for k in FIXED_KINDS]
    order = FIXED_KINDS + LEARNED_KINDS
    return found.select("doc_id", *counts, digest(join_spans(F.col("base"), order)).alias("base_sha256"),
                        join_spans(F.col("spans"), order).alias("spans"))
