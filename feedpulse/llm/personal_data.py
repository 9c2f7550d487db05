"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Two kinds of rules propose spans. Strict formats with their checks (card checksum, number
ranges) always count. Looser generators propose more, overlapping spans, which boosted trees
score by format and surroundings; those above a calibrated threshold are added. The trees are
trained on a bounded sample of the corpus: its strict finds, rewritten in looser forms where they
stand, are the true examples, and what else the generators propose there are the false ones. They
are then applied as plain column expressions: a text is searched within its own row, without a
shuffle or Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A match starts where the last one ended or where a run of its characters begins: the same
# matches as without that condition, but no run is tried again from each of its characters.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

_LOOSE_ADDRESS = r"(?:\G|(?<![^\s@]))(?:(?![\[(]at[\])])[^\s@])++(?:@| ?[\[(]at[\])] ?)[^\s@]*[^\s@.,;:!?)]"
_LOOSE_NUMBER = r"(?:\+|\((?=[0-9]+\)))?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"

#: Documents from which the trees are trained, at most.
SAMPLE_DOCUMENTS = 4000
#: Examples taken from those documents, at most.
SAMPLE_EXAMPLES = 100_000
#: Share of held-out candidates above the threshold that must be true.
PRECISION = 0.98
SEED = 7
#: Tasks that look for examples.
_SPREAD = 16

FEATURES = ("length", "digits", "separators", "dots", "letters", "plus", "at", "before", "after", "cue", "first", "last", "checksum")
_CUE = r"(?i)(?:mail|call|phone|tel|fax|card|visa|contact|address|ip)\W*$"
_CONTEXT = 24

#: Array items and characters handled at a time, so that the work grows in line with a text's length.
_CHUNK = 128
_PIECE = 1024

# Made-up sentences, personal data and other numbers: with them, a corpus with few examples of its own has enough.
_SENTENCES = (
    "Please write to {} today.", "Call {}, or come by.", "{} is what it says", "We noted ({}) there.", "Contact: {}\nThank you", "It was {} at last.",
    "Then {} and more", "See {}.", "They gave {}; nobody asked.", "At the end: {}", "Is it {}?", "Ask for Kim at {}, any time.",
)
_PERSONAL = ("jo.doe@mail.example.com", "info@example.org", "+1 (202) 555-0143", "+44 20 7946 0958", "+49 30 2312 5017", "4111 1111 1111 1111")
_OTHER = (
    "2024-06-22 10:30", "22.06.2024 10", "1990-1995", "2019 2020 2021", "10 000 000", "12345678", "3.14159265", "978-3-16-148410-0", "1234567890123456",
    "4111.1111.1111.1112", "@someone", "a@b", "x=@y", "48.85837 2.29448", "1.250.000.000", "20240622103000", "c0ffee12345678ab", "2024.06.22-2024.07.01",
)


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, join) -> Column:
    """For each number, what ``join`` (a sum or a maximum) makes of 0 and all numbers before it.

    Each step of an aggregation copies what it has gathered, so it gathers one chunk at a time,
    which starts from what the chunks before it come to.
    """
    state = lambda now, seen: F.struct(now.alias("now"), seen.alias("seen"))
    add = lambda acc, x: state(join(acc["now"], x), F.concat(acc["seen"], F.array(acc["now"])))
    from_ = lambda start, items: F.aggregate(items, state(start, F.array().cast("array<int>")), add, lambda acc: acc["seen"])
    cut = lambda x: F.transform(F.sequence(F.lit(0), F.size(x), F.lit(_CHUNK)), lambda i: F.slice(x, i + 1, F.lit(_CHUNK)))
    starts = lambda chunks: from_(F.lit(0), F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), join)))
    return _once(_once(numbers, cut), lambda chunks: F.flatten(F.zip_with(starts(chunks), chunks, from_)))


def _pieces(text: Column) -> Column:
    """``text`` in pieces of equal length, from which ``_cut`` reads without counting from the text's start."""
    return F.when(F.length(text) <= _PIECE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    first = (start / _PIECE).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, (end / _PIECE).cast("int") - first + 1), "")
    return F.substring(near, start - first * _PIECE + 1, end - start)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the card checksum."""
    backwards = F.filter(F.split(F.reverse(_digits(number)), ""), lambda c: c != "")
    digit = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0))
    return F.aggregate(F.transform(backwards, digit), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(_IP_PARTS),
        "card": F.when(n.between(13, 19), _luhn(found)).otherwise(False),
        "phone": n.between(9, 15),
    }[kind]


def _matches(text: Column, pattern: str, kind: str, needs: str) -> Column:
    """All matches, leftmost and non-overlapping, as structs of kind, start, end (code points) and found text."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")

    def place(x: Column) -> Column:
        sizes = F.zip_with(x["gaps"], x["found"], lambda gap, found: F.length(gap) + F.length(found))
        return _once(_running(sizes, lambda a, b: a + b), lambda at: F.transform(x["found"], lambda found, i: span(F.get(at, i) + F.length(F.get(x["gaps"], i)), found)))

    def span(start: Column, found: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(found)).alias("end"), found.alias("found"))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(needs), _once(parts, place)).otherwise(empty)


def _base(text: Column) -> Column:
    patterns = {"email": (_EMAIL, "@"), "ip": (_IP, r"[0-9]\.[0-9]"), "card": (_CARD, "[0-9][ -]?[0-9]"), "phone": (_PHONE, r"\+[0-9]")}
    strict = lambda kind, pattern, needs: F.filter(_matches(text, pattern, kind, needs), lambda x: _valid(kind, x["found"]))
    return F.concat(*(strict(kind, *rule) for kind, rule in patterns.items()))


def _candidates(text: Column) -> Column:
    return F.concat(_matches(text, _LOOSE_ADDRESS, "email", r"@|[\[(]at[\])]"), _matches(text, _LOOSE_NUMBER, "number", "[0-9][ ().-]{0,2}[0-9]"))


def _replaced(text: Column, spans: Column, by) -> Column:
    """``text`` with each of ``spans``, ascending by start, replaced by ``by(span, at)``, where ``at`` is the end of all earlier ones."""
    ends = F.transform(spans, lambda x: x["end"])

    def build(x: Column) -> Column:
        between = lambda span, at: _cut(x["pieces"], at, F.greatest(at, span["start"]))
        parts = F.transform(spans, lambda span, i: _once(F.get(x["at"], i), lambda at: F.concat(between(span, at), by(span, at))))
        return F.concat(F.array_join(parts, ""), _cut(x["pieces"], F.array_max(ends), F.length(text)))

    return F.when(F.size(spans) > 0, _once(F.struct(_pieces(text).alias("pieces"), _running(ends, lambda a, b: F.greatest(a, b)).alias("at")), build)).otherwise(text)


def _without(text: Column, spans: Column) -> Column:
    """``text`` with line ends in place of ``spans``: no candidate reaches across them, and all others keep their places."""
    by_start = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    return _replaced(text, by_start, lambda x, at: F.repeat(F.lit("\n"), x["end"] - F.greatest(at, x["start"])))


def _features(pieces: Column, span: Column) -> dict[str, Column]:
    """Format and surroundings of one candidate, as numbers."""
    found, count = span["found"], lambda p: F.length(F.regexp_replace(span["found"], p, "")).cast("double")
    start = F.greatest(F.lit(0), span["start"] - _CONTEXT)
    before, after = _cut(pieces, start, span["start"]), _cut(pieces, span["end"], span["end"] + 1)
    flag = lambda c: c.cast("double")
    return dict(zip(FEATURES, (
        F.length(found).cast("double"), count("[^0-9]"), count("[^ ()-]"), count(r"[^.]"), count("[^A-Za-z]"), flag(found.startswith("+")),
        flag(found.contains("@")), flag(before.rlike(r"(?:^|[\s(])$")), flag(after.rlike(r"^(?:[\s.,;:!?)]|$)")), flag(before.rlike(_CUE)),
        F.length(F.regexp_extract(found, "[0-9]+", 0)).cast("double"), F.length(F.regexp_extract(found, "[0-9]+$", 0)).cast("double"), flag(_valid("card", found)),
    )))


@dataclass
class CandidateModel:
    """Boosted trees as nested rules over features, and the score from which a candidate counts."""

    trees: list[tuple[float, list]]
    threshold: float

    def score(self, features: dict[str, Column]) -> Column:
        def rule(node: list) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            name, split, low, high = node
            return F.when(features[name] <= split, rule(low)).otherwise(rule(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + F.lit(weight) * rule(tree)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * total))


def _read_tree(lines: list[str]) -> list:
    """The nested rules of a tree from its printed form: If, its branch, Else, its branch; or Predict."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return [float(line.split(":")[1])]
    feature, split = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)
    return [FEATURES[int(feature)], float(split), low, _read_tree(lines)]


def rules_of(model: GBTClassificationModel) -> list[tuple[float, list]]:
    """The weight and the nested rules of each tree of a model fitted on ``FEATURES``."""
    lines = lambda tree: [x for x in tree.toDebugString.splitlines()[1:] if x.strip()]
    return [(float(weight), _read_tree(lines(tree))) for weight, tree in zip(model.treeWeights, model.trees)]


def _looser(span: Column) -> Column:
    """A strict find as people also write it, in forms that the strict formats miss."""
    found, kind = span["found"], span["kind"]
    address = F.array(*(F.replace(found, F.lit("@"), F.lit(at)) for at in (" [at] ", "[at]", " (at) ", "(at)")))
    national = F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20.-]*(?=[\x20(.-])[\x20.-]*|^\+", "")
    grouped = lambda by: F.regexp_replace(F.regexp_replace(national, r"^[^0-9]+", ""), r"[^0-9]+", by)
    phone = F.array(national, F.regexp_replace(found, r"^\+", "00"), F.regexp_replace(found, r"^\+", ""), *map(grouped, "-. "))
    card = F.array(*(F.regexp_replace(_digits(found), "([0-9]{4})(?=[0-9])", "$1" + by) for by in (".", "  ", " -")))
    return F.when(kind == "email", address).when(kind == "phone", phone).when(kind == "card", card).otherwise(F.array().cast("array<string>"))


def _examples(texts: DataFrame) -> DataFrame:
    """Candidates of ``texts`` as features, with their ``label`` and ``shape``: strict finds in looser forms are true, others false.

    A third of the texts is ``held`` out, with all that stems from them.
    """
    text, size = F.col("text"), 2 * _CONTEXT
    spans = texts.select("text", _base(text).alias("base")).withColumn("rest", _without(text, F.col("base")))
    spans = spans.withColumn("others", _candidates(F.col("rest"))).withColumn("pieces", _pieces(text))
    start = lambda x: F.greatest(F.lit(0), x["start"] - size)
    around = lambda x: (_cut(F.col("pieces"), start(x), x["start"]).alias("before"), _cut(F.col("pieces"), x["end"], x["end"] + size).alias("after"))
    marked = lambda spans, label: F.transform(spans, lambda x: F.struct(F.lit(label).alias("label"), x.alias("span"), *around(x)))
    held = (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held")
    # an outer explode, since the filter that a plain one brings along would repeat the steps above
    spans = spans.select(held, F.explode_outer(F.concat(marked("base", 1.0), marked("others", 0.0))).alias("x")).where("x is not null").select("held", "x.*")
    forms = F.when(F.col("label") == 1, _looser(F.col("span"))).otherwise(F.array("span.found"))
    forms = spans.select("held", "label", "before", "after", F.explode_outer(forms).alias("form")).where("form is not null")
    place = F.struct(F.length("before").alias("start"), (F.length("before") + F.length("form")).alias("end"))
    forms = forms.select("held", "label", place.alias("place"), F.concat("before", "form", "after").alias("text"))
    forms = forms.withColumn("base", _base(text)).withColumn("rest", _without(text, F.col("base")))
    proposed = F.filter(_candidates(F.col("rest")), lambda x: (F.col("place.start") < x["end"]) & (x["start"] < F.col("place.end")))
    rows = forms.select("held", "label", "text", F.explode_outer(proposed).alias("span")).where("span is not null")
    letters = F.regexp_replace("span.found", r"[^\s@()\[\]]+", "a")
    shape = F.when(F.col("span.kind") == "email", letters).otherwise(F.regexp_replace("span.found", "[0-9]", "9"))
    return rows.select(*(c.alias(k) for k, c in _features(F.array(text), F.col("span")).items()), "held", "label", shape.alias("shape"))


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, precision: float = PRECISION, seed: int = SEED) -> CandidateModel | None:
    """Train on at most ``sample_documents`` documents and a few made-up sentences; None without documents.

    The documents are chosen by a hash of their texts, so the same rows give the same model however
    they are spread. At most ``SAMPLE_EXAMPLES`` of their candidates are used.
    The threshold is the lowest at which ``precision`` of the held-out candidates above it are
    true; if there is none, no candidate counts. A candidate of the corpus that has the shape of a
    rewritten find may well be personal data, so it is no false example.
    """
    n = docs.count()
    if not n:
        return None
    hashed = docs.where("text is not null").select("text", F.xxhash64("text", F.lit(seed)).alias("at"))
    some = hashed.where(F.pmod("at", F.lit(1 << 30)) < int(min(1.0, 1.2 * sample_documents / n) * (1 << 30)))  # a few more than needed
    sample = some.distinct().orderBy("at", "text").limit(sample_documents).repartition(_SPREAD).select("text")
    made_up = docs.sparkSession.createDataFrame([(s.format(x),) for s in _SENTENCES for x in _PERSONAL + _OTHER], "text string").coalesce(1)
    examples = _examples(sample.unionByName(made_up))
    pandas = examples.orderBy(F.xxhash64(*examples.columns), *examples.columns).limit(SAMPLE_EXAMPLES).toPandas()
    true = pandas["label"] == 1
    pandas = pandas[true | ~pandas["shape"].isin(set(pandas["shape"][true]))].drop(columns="shape")
    pandas = pandas.sort_values(list(pandas.columns), ignore_index=True)
    shuffled = pandas.sample(frac=1.0, random_state=seed)
    # each find gives several true examples, so false ones weigh more where they are fewer
    true = shuffled["label"] == 1
    shuffled["weight"] = 1.0
    shuffled.loc[~true, "weight"] = max(1.0, true.sum() / (~true).sum())
    held_out = shuffled.pop("held")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learn, held = (assembler.transform(docs.sparkSession.createDataFrame(x).coalesce(1)) for x in (shuffled[~held_out], shuffled[held_out]))
    model = GBTClassifier(maxIter=8, maxDepth=5, weightCol="weight", seed=seed).fit(learn)
    scored = model.transform(held).select("label", "weight", vector_to_array("probability")[1].alias("p")).toPandas().sort_values("p", ascending=False)
    right = (scored["label"] * scored["weight"]).cumsum() / scored["weight"].cumsum()
    last_of_score = scored["p"] != scored["p"].shift(-1)
    good = scored["p"][(right >= precision) & last_of_score]
    return CandidateModel(rules_of(model), float(good.min()) if len(good) else 2.0)


def _kind(span: Column) -> Column:
    """The kind of an accepted candidate."""
    n = F.length(_digits(span["found"]))
    return F.when(span["kind"] == "email", "email").when(span["found"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip").when((n >= 13) & ~span["found"].rlike(r"^(?:\+|00)"), "card").otherwise("phone")


def _found(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``base_spans`` and ``spans``."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _base(F.coalesce("text", F.lit(""))).alias("base_spans"))
    if model is None or model.threshold > 1:
        return rows.withColumn("spans", F.col("base_spans"))
    rows = rows.withColumn("rest", _without(text, F.col("base_spans"))).withColumn("more", _candidates(F.col("rest"))).drop("rest")
    rows = rows.withColumn("pieces", F.when(F.size("more") > 0, _pieces(text)))
    # each feature is worked out once, then read by all trees
    described = F.transform("more", lambda x: F.struct(x.alias("span"), *(c.alias(k) for k, c in _features(F.col("pieces"), x).items())))
    good = F.transform(F.filter(described, lambda x: model.score({k: x[k] for k in FEATURES}) >= model.threshold), lambda x: x["span"])
    named = F.transform(good, lambda x: F.struct(_kind(x).alias("kind"), x["start"], x["end"], x["found"]))
    rows = rows.withColumn("more", F.when(F.size("more") > 0, named).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")))
    every = F.concat("base_spans", "more")
    by_kind = F.concat(*(F.sort_array(F.filter(every, lambda x: x["kind"] == kind)) for kind in KINDS))
    return rows.select("row", "base_spans", F.when(F.size("more") > 0, by_kind).otherwise(F.col("base_spans")).alias("spans"))


def find(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (all of them) to ``docs``: arrays of kind, start, end (code
    points, end exclusive) and found text, by kind in the order of ``KINDS``, then start.

    Needs ``text``; null has no spans. Columns of the added names are replaced; every row stays.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("base_spans", "spans")]
    return _found(docs, model).select(*own, "base_spans", "spans")


def redact(docs: DataFrame, model: CandidateModel | None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets; overlapping spans give the first one's."""
    by_start = F.sort_array(F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])))
    named = lambda x, at: F.when(x["start"] >= at, F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise("")
    rows = _found(docs, model).select("row", by_start.alias("spans"))
    clean = _replaced(F.col("row.text"), F.col("spans"), named)
    return rows.select(*((clean if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
