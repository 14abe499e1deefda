"""Secrets in texts, told apart by who holds them, in DataFrame functions only.

Three patterns always count: assignments to a password-like name, access key ids and long
hexadecimal strings. A fourth finds long tokens of mixed characters, which are often harmless. For
these the corpus decides: a value that many owners have is a copied example, one that a few owners
have looks like a live credential and is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.session import materialize
from phenoscope.sources.tables import read_table

# Kind, pattern, group that holds the secret, least length of that group; in the order of the output.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9A-Z+/_-]*[a-z])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20),
)
BASE = ("assign", "access", "hex")
MAX_OWNERS = 2  # a value that more owners hold is an example
REDACTED = "[SECRET]"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:bigint>"


def _spans(text: Column, rank: int) -> Column:
    """Matches of a pattern with their places: what lies between them gives the distances."""
    kind, pattern, group, least = PATTERNS[rank]
    regex = F.lit(pattern)
    whole, value = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
    between = F.split(text, pattern, -1)
    start = F.aggregate(
        F.arrays_zip(between.alias("gap"), whole.alias("match"), value.alias("value")),
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() AS array<{SPAN}>)").alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(
                F.length(x["value"]) >= least,
                F.concat(s["spans"], F.array(F.struct(
                    (s["at"] + F.length(x["gap"])).alias("start"), F.lit(rank).alias("rank"),
                    (s["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value"),
                ))),
            ).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return F.when(text.rlike(pattern), start).otherwise(F.expr(f"cast(array() AS array<{SPAN}>)"))


def _scanned(df: DataFrame, text_col: str) -> DataFrame:
    """Adds _found: the spans of all patterns by start, then kind."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    out = df.withColumn("_text", text)
    return out.withColumn("_found", F.sort_array(F.concat(*[_spans(F.col("_text"), r) for r in range(len(PATTERNS))])))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_secrets(df: DataFrame, text_col: str = "text", owner_col: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """``df`` with n_assign, n_access, n_hex, base_sha256, spans, n_live, n_example and redacted.

    Spans are kind:start:end in code points, end exclusive, joined by commas. Of the values found,
    n_live are held by at most ``max_owners`` owners and n_example by more. redacted is the text
    with every span replaced. A null text counts as empty, a null owner as one owner; every row
    stays; columns of ``df`` with the new names are replaced.
    """
    made = {"n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_example", "redacted"}
    own = [c for c in df.columns if c.lower() not in made]
    owner = F.coalesce(F.col(f"`{owner_col}`").cast("string"), F.lit("")) if owner_col in df.columns else F.lit("")
    source = df.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_own"), F.col(f"`{text_col}`").alias("_source"), owner.alias("_owner"))
    scanned = _scanned(source, "_source").drop("_source")

    # only rows with a span are joined with the corpus counts; they are few, and numbered as written
    hits = materialize(scanned.where(F.size("_found") > 0)).withColumn("_row", F.monotonically_increasing_id())
    values = hits.select("_row", "_owner", F.explode("_found").alias("span"))
    held = values.select(F.col("span.value").alias("value"), "_owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    told = values.select("_row", F.col("span.value").alias("value")).distinct().join(held, "value")
    live = told.groupBy("_row").agg(
        F.collect_set(F.when(F.col("owners") <= max_owners, F.col("value"))).alias("_live"), F.count("*").alias("_values")
    )
    none = F.expr("cast(array() AS array<bigint>)")
    hits = hits.join(live, "_row").drop("_row")
    rest = scanned.where(F.size("_found") == 0).withColumn("_live", none).withColumn("_values", F.lit(0).cast("long"))
    out = hits.unionByName(rest)

    is_base = lambda s: s["kind"].isin(*BASE)
    out = out.withColumn("_spans", F.filter("_found", lambda s: is_base(s) | F.array_contains("_live", s["value"])))
    count = lambda kind: F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long")
    cut = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(a["text"], F.substring(F.col("_text"), a["at"] + 1, s["start"] - a["at"]), F.lit(REDACTED))).otherwise(a["text"]).alias("text"),
        ),
        lambda a: F.concat(a["text"], F.substring(F.col("_text"), a["at"] + 1, F.length("_text"))),
    )
    return out.select(
        "_own.*",
        *[count(k).alias(f"n_{k}") for k in BASE],
        F.sha2(_joined(F.filter("_found", is_base)), 256).alias("base_sha256"),
        _joined(F.col("_spans")).alias("spans"),
        F.size("_live").cast("long").alias("n_live"),
        (F.col("_values") - F.size("_live")).alias("n_example"),
        F.when(F.size("_spans") > 0, cut).otherwise(F.col("_text")).alias("redacted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; the documents' sources are the owners."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return with_secrets(docs).drop("text", "source", "redacted")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their secrets replaced; n_chars, where there is one, follows the new text.

    All rows and columns stay, whatever the columns are called; a null text stays null.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_others")
    out = with_secrets(docs.select(others, "text", *[c for c in ("source",) if c in docs.columns]))
    text = F.when(F.col("text").isNotNull(), F.col("redacted"))
    new = {"text": text, "n_chars": F.length(text)}
    return out.select(*[new.get(f.name, F.col(f"_others.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])
