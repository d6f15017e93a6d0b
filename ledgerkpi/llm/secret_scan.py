"""Finding secrets: known patterns, and strings that look random rather than named.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other strings of token characters
are judged by two character Markov models, one of random strings and one of ordinary identifiers. A string is
reported as ``random`` where the log-likelihood ratio exceeds MARGIN for each character and LEAST_RATIO in total, so a
short string must look more random than a long one. Strings of SHORT_LENGTH characters or more are judged; those
under LONG_LENGTH only if they hold a digit, as letters alone are a word at that length.

Both models are learned from labelled samples. Secrets are what the patterns find. Ordinary are the common words of the
texts, and the long strings that consist of them. What is to be judged never counts as ordinary by itself, so
many random strings in the texts don't make each other look ordinary.

Everything runs as DataFrame functions. The models are one constant array of 128 * 128 numbers.
Positions count code points and ends are exclusive.

Odd input: null and empty texts have no spans, very long ones are searched whole; repeated rows have equal results. Without
samples of a class its model takes every character as equally likely. Tables without rows give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import free_name, read, stored

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
VALUE_LENGTH = 8

SHORT_LENGTH, LONG_LENGTH = 12, 20
BARE = rf"[A-Za-z0-9+/_=-]{{{LONG_LENGTH},}}|(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{{{SHORT_LENGTH},}}"
MARGIN, LEAST_RATIO = 0.2, 6.0
COMMON = 5  # occurrences that make a run of letters a common word
SMOOTHING = 0.5
CODES = 128


def found(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap, as an array of structs: start, rank, end, kind, match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    first = F.struct(F.lit(0).alias("end"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["end"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, first, step)["spans"]).otherwise(F.array().cast(_SPANS))


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns; an assigned value has VALUE_LENGTH or more characters."""
    assigned = F.filter(found(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= VALUE_LENGTH)
    return F.concat(assigned, found(text, ACCESS, "access"), found(text, HEX, "hex"))


def bare_spans(text: Column, known: Column) -> Column:
    """Long token-like strings that touch no known span."""
    return F.filter(found(text, BARE, "random"),
                    lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def _steps(text: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    # Split once, as finding the n-th character of a string takes n steps.
    codes = F.transform(F.split(text, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
    count = F.greatest(F.length(text) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, count), F.slice(codes, 2, count), lambda a, b: a * CODES + b)


def markov_ratio(samples: DataFrame) -> Column:
    """A constant array: for each pair of characters, the log-likelihood ratio of random over ordinary.

    ``samples`` has value (string) and secret (boolean). Transitions never seen get SMOOTHING counts.
    """
    pairs = (samples.filter("value is not null and secret is not null")
             .select(F.explode(_steps(F.col("value"))).alias("pair"), "secret")
             .groupBy("pair").agg(F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary")))
    grid = samples.sparkSession.range(CODES * CODES).withColumnRenamed("id", "cell").coalesce(1)
    full = (grid.join(pairs, grid["cell"] == pairs["pair"], "left")
            .select("cell", F.expr("cell div 128").alias("before"), F.coalesce("random", F.lit(0)).alias("random"),
                    F.coalesce("ordinary", F.lit(0)).alias("ordinary")))
    totals = full.groupBy("before").agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))

    def log_share(part: str) -> Column:
        return F.log((F.col(part) + SMOOTHING) / (F.col(f"all_{part}") + SMOOTHING * CODES))

    rows = full.join(totals, "before").select("cell", (log_share("random") - log_share("ordinary")).alias("ratio"))
    ratios = [r["ratio"] for r in rows.orderBy("cell").collect()]
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")


def looks_random(value: Column, ratio: Column) -> Column:
    """Whether a string is likelier random than ordinary, by MARGIN a character and LEAST_RATIO in all."""
    total = F.aggregate(_steps(value), F.lit(0.0), lambda so_far, pair: so_far + F.element_at(ratio, pair + 1))
    return total > F.greatest(MARGIN * (F.length(value) - 1), F.lit(LEAST_RATIO))


def _letter_runs(text: Column) -> Column:
    """Runs of letters in lower case; a capital after a small letter begins a new one."""
    return F.split(F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")), "[^a-z]+")


def ordinary_strings(texts: DataFrame, strings: DataFrame) -> DataFrame:
    """Common words of ``texts`` (text), and the ``strings`` (value) whose runs of three letters or more are all common."""
    words = texts.select(F.explode(_letter_runs(F.col("text"))).alias("word")).filter(F.length("word") > 2)
    common = stored(words.groupBy("word").count().filter(F.col("count") >= COMMON).select("word"), "common-words")
    runs = (strings.select("value").distinct()
            .select("value", F.explode(F.filter(_letter_runs(F.col("value")), lambda r: F.length(r) > 2)).alias("word")))
    known = runs.join(common.withColumn("known", F.lit(True)), "word", "left").groupBy("value").agg(F.every(F.col("known").isNotNull()).alias("all"))
    return common.select(F.col("word").alias("value")).union(known.filter("all").select("value"))


def scan(docs: DataFrame, ratio: Column | None = None, into: str = "secrets", text: str = "text") -> DataFrame:
    """Adds the array ``into`` of all spans by start and kind; those of the patterns only, without a model."""
    whole = F.coalesce(F.col(text), F.lit(""))
    known, bare = free_name(docs, "known_spans"), free_name(docs, "bare_spans")
    rows = docs.withColumn(known, pattern_spans(whole))
    if ratio is None:
        return rows.withColumn(into, F.array_sort(known)).drop(known)
    rows = rows.withColumn(bare, bare_spans(whole, F.col(known)))
    random = F.filter(bare, lambda s: looks_random(s["match"], ratio))
    return rows.withColumn(into, F.array_sort(F.concat(known, random))).drop(known, bare)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document."""
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (docs.withColumn("known", pattern_spans(F.col("text")))
            .select("doc_id", "known", bare_spans(F.col("text"), F.col("known")).alias("bare")))
    rows = stored(rows, "secret-spans")
    value = F.col("s.match")
    secret = F.when(F.col("s.kind") == "assign", F.regexp_extract(value, ASSIGN, 2)).otherwise(value)
    strings = rows.select(F.explode("bare").alias("s")).select(value.alias("value"))
    samples = (rows.select(F.explode("known").alias("s")).select(secret.alias("value"), F.lit(True).alias("secret"))
               .union(ordinary_strings(docs, strings).select("value", F.lit(False))))
    model = markov_ratio(samples)
    random = F.filter("bare", lambda s: looks_random(s["match"], model))

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(F.array_sort("known")), 256).alias("base_sha256"),
                       listed(F.array_sort(F.concat("known", random))).alias("spans"), F.size(random).alias("n_random"))
