"""Quality rules on whole texts, in DataFrame functions only.

Base rules reject texts that are short or repeat themselves. The others compare two histograms of a
text with those usual in its language: kinds of characters (letters, capitals, digits, spaces,
punctuation, letters without case, signs) and common words. The usual share of each kind or word is
the median over the distinct texts of the language that pass the base rules, so neither copies nor
long texts nor a large minority of another make-up move it. The measure is the Jensen-Shannon
distance, 0 for equal and 1 for disjoint histograms. Short texts have chance histograms, so each
comparison needs a least length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.session import materialize
from phenoscope.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "der", "die", "und", "das", "de", "la", "le", "et", "les", "que", "el", "en")
KINDS = ("lower", "upper", "digit", "space", "mark", "caseless", "sign")
MAX_KIND_DISTANCE, KIND_CHARS = 0.25, 100
MAX_WORD_DISTANCE, WORD_WORDS = 0.24, 100
# Shares are counted in steps of 1 / STEPS, so an exact median needs no more memory than STEPS counts.
STEPS = 10_000
LANGUAGES_SENT = 100_000  # languages whose references are broadcast at most: about 30 MB

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = ("_lang", "_text_key", "_kinds", "_common")


def _without(text: str, kind: str) -> Column:
    return F.regexp_replace(F.col(text), f"[{kind}]+", "")


def _with_histograms(df: DataFrame, text_col: str) -> DataFrame:
    """Adds _words, _signs, _kinds (characters of each kind) and _common (each common word, then the others)."""
    out = df.withColumn("_text", F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    out = out.withColumn("_words", F.filter(F.split("_text", f"[{SPACE}]+"), lambda w: w != ""))
    left = "_text"
    for name, kind in zip(KINDS, (r"\p{Ll}", r"\p{Lu}", r"\p{N}", SPACE, ".,;:!?'\"()\\-", r"\p{Lo}")):
        out = out.withColumn(f"_no_{name}", _without(left, kind))
        left = f"_no_{name}"
    sizes = [F.length(c) for c in ("_text", *(f"_no_{k}" for k in KINDS[:-1]))]
    kinds = [a - b for a, b in zip(sizes, sizes[1:])] + [sizes[-1]]
    common = F.filter(F.transform("_words", F.lower), lambda w: w.isin(*COMMON_WORDS))
    out = out.withColumn("_kinds", F.array(*[k.cast("double") for k in kinds])).withColumn("_found", common)
    times = lambda word: F.size(F.filter("_found", lambda w: w == word)).cast("double")
    others = (F.size("_words") - F.size("_found")).cast("double")
    return out.withColumn("_common", F.array(*map(times, COMMON_WORDS), others))


def _language(df: DataFrame, lang_col: str) -> Column:
    """The language in lower case; null if it is unknown: no column, null, blank or "und" (undetermined)."""
    if lang_col not in df.columns:
        return F.lit(None).cast("string")
    lang = F.lower(F.trim(F.col(f"`{lang_col}`").cast("string")))
    return F.when(~lang.isin("", "und"), lang)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)


def jensen_shannon_distance(a: Column, b: Column) -> Column:
    """Distance of two arrays of counts, 0 to 1; null if either has no counts."""
    share = lambda counts: F.transform(counts, lambda v: v / F.nullif(_total(counts), F.lit(0.0)))
    part = lambda u, m: F.when(u > 0, u * F.log2(u / m)).otherwise(0.0)
    parts = F.zip_with(share(a), share(b), lambda u, v: (part(u, (u + v) / 2) + part(v, (u + v) / 2)) / 2)
    return F.sqrt(F.abs(_total(parts)))  # rounding can leave the total of equal histograms just below 0


def _repeat_words() -> Column:
    """Words in a run of three that the text holds twice or more.

    ``_sorted`` has the runs (hash, first word) in order, so equal ones are neighbours. Each repeated run adds the
    words up to the next one's first, three at most.
    """
    return F.expr("""
        CASE WHEN size(_starts) = 0 THEN 0L ELSE aggregate(
            transform(_starts, (at, k) -> least(3, coalesce(get(_starts, k + 1) - at, 3))), 0L, (total, n) -> total + n) END""")


def _own_columns(df: DataFrame) -> list[Column]:
    made = {*COUNTS, "kind_distance", "word_distance", "base_failed", "kept"}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in made and c not in MEASURED]


def _measured(df: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``df`` with the counts of COUNTS, base_failed and the columns of MEASURED."""
    own = _own_columns(df)
    source = df.select(*own, F.col(f"`{text_col}`").alias("_source"), _language(df, lang_col).alias("_lang"))
    out = _with_histograms(source, "_source")
    run = lambda i: F.xxhash64(F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2])
    numbered = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.struct(run(i).alias("hash"), i.alias("at")))
    runs = F.when(F.size("_words") >= 3, numbered).otherwise(F.expr("cast(array() AS array<struct<hash:bigint,at:int>>)"))
    out = out.withColumn("_sorted", F.sort_array(runs))
    repeated = F.expr("filter(_sorted, (r, k) -> r.hash <=> get(_sorted, k - 1).hash OR r.hash <=> get(_sorted, k + 1).hash)")
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda r: r["at"])))
    out = out.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length("_text") - F.col("_kinds")[3]).cast("long"),
        "n_symbols": (F.length("_no_upper") - F.length(F.regexp_replace("_no_upper", "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(),
        "_text_key": F.xxhash64("_text"),
    })
    out = out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return out.select(*own, *COUNTS, "base_failed", *MEASURED)


def _references(measured: DataFrame) -> DataFrame:
    """(_lang, _lang_kinds, _lang_common): the median shares of each known language."""
    steps = lambda c: F.transform(c, lambda v: F.round(STEPS * v / _total(F.col(c))).cast("int")).alias(c)
    texts = measured.where("_lang is not null and not base_failed").select("_lang", "_text_key", steps("_kinds"), steps("_common")).distinct()
    medians = lambda c, n: F.array(*[F.median(F.col(c)[i]) for i in range(n)])
    return texts.groupBy("_lang").agg(medians("_kinds", len(KINDS)).alias("_lang_kinds"), medians("_common", len(COMMON_WORDS) + 1).alias("_lang_common"))


def language_references(df: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Both usual histograms of each known language of ``df`` that has a text passing the base rules."""
    return _references(_measured(df, text_col, lang_col))


def _judged(measured: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Measured rows with both distances and the verdict; ``references`` are by default those of the rows."""
    if references is None:
        measured = materialize(measured)
        references = materialize(_references(measured))
    small = references.count() <= LANGUAGES_SENT
    out = measured.join(F.broadcast(references) if small else references, "_lang", "left")
    out = out.withColumns({
        "kind_distance": F.when(_total(F.col("_kinds")) >= KIND_CHARS, jensen_shannon_distance(F.col("_kinds"), F.col("_lang_kinds"))),
        "word_distance": F.when(F.col("n_words") >= WORD_WORDS, jensen_shannon_distance(F.col("_common"), F.col("_lang_common"))),
    })
    far = (F.coalesce("kind_distance", F.lit(0.0)) > MAX_KIND_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    out = out.withColumn("kept", ~F.col("base_failed") & ~far)
    return out.select(*_own_columns(measured), *COUNTS, "kind_distance", "word_distance", "base_failed", "kept")


def with_quality_rules(df: DataFrame, text_col: str = "text", lang_col: str = "lang", references: DataFrame | None = None) -> DataFrame:
    """``df`` with the counts of COUNTS, kind_distance, word_distance, base_failed and kept.

    ``references`` are the usual histograms of the languages, by default those of ``df``, whose rows
    are then written once with their counts. Null and empty texts have no words and fail the base
    rules. A text of unknown language is not compared: its distances are null and the base rules
    decide. Every row stays; columns of ``df`` with the new names are replaced.
    """
    return _judged(_measured(df, text_col, lang_col), references)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    # only the counts are written, not the texts
    judged = _judged(_measured(docs, "text", "lang").drop("text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "kind_distance", "word_distance")


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass all rules, in their own columns whatever these are called.

    Documents with null, empty or short texts go. Repeated rows are judged each.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document")
    inputs = [F.col(c) for c in ("text", "lang") if c in docs.columns]
    ruled = _judged(_measured(docs.select(whole, *inputs), "text", "lang").drop("text", "lang"))
    # the row number keeps the filter above the rules: pushed below, it would repeat each rule's
    # expressions in one another, many times over
    return ruled.withColumn("_row", F.monotonically_increasing_id()).where("kept and _row >= 0").select("_document.*")
