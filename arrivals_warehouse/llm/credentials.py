"""Secret scans that weigh each find by who else has it.

Patterns alone cannot tell a live credential from the sample key of a manual. Copies
can: a sample stands in the repositories of many owners, or in a great many of one, a live key in few of a single owner.
The value of each find is hashed without the name and quotes around it, and the distinct repositories and owners of each
hash are counted over the whole corpus. Together they decide whether a find looks live. Strings that only look random are
reported if they do; strings in a known credential format are always reported, with the verdict beside them.

All of it is column expressions and joins. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_warehouse.llm.storage import stored

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known formats by name, in the order in which finds at one place are listed.
FORMATS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Long runs of mixed letters and digits, which are secrets only if few owners have them.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
KINDS = (*FORMATS, "opaque")


def finds(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost matches of a pattern, as structs of the sizes of the gap before and of the match, and a hash of its value; null without any.

    The texts between matches give the positions that Spark's match functions leave out: they are sums of these sizes.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def measured(pair: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        value = F.regexp_extract(match, pattern, 1) if kind == "assign" else match
        return F.struct(
            F.char_length(gap).alias("gap"), F.octet_length(gap).alias("gap_bytes"),
            F.char_length(match).alias("size"), F.octet_length(match).alias("size_bytes"),
            F.when((F.lit(kind) != "assign") | (F.char_length(value) >= 6), F.sha2(value, 256)).alias("hash"),
        )

    found = F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.transform(F.filter(pairs, lambda pair: pair["match"].isNotNull()), measured).alias("finds"))
    return F.when(text.rlike(pattern), found)


def secret_spans(
    documents: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", most_owners: int = 1, most_repositories: int = 20
) -> DataFrame:
    """One row per document with its spans, an array by start and kind.

    A span has start, kind, end, its place in bytes, repositories and owners, the numbers of those that hold the same
    value, and live: whether these are at most most_repositories and most_owners. Opaque strings that aren't live are left
    out, as are those that overlap a span of a known format. An assignment needs a value of six characters or more.
    repository names the column that identifies a document; rows that repeat it are scanned one by one. Null texts are
    empty; a null owner counts as one owner, and a null repository as one repository.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    scans = F.array(*(finds(content, kind, pattern) for kind, pattern in {**FORMATS, "opaque": OPAQUE}.items()))
    scanned = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.array_compact(scans).alias("scans"),
        ),
        "secret-candidates",
    )
    each = scanned.select("row", "repository", "owner", F.inline("scans")).select("row", "repository", "owner", "kind", F.posexplode("finds").alias("place", "find"))
    along = Window.partitionBy("row", "kind").orderBy("place")
    end, byte_end = (F.sum(F.col(f"find.gap{unit}") + F.col(f"find.size{unit}")).over(along).cast("int") for unit in ("", "_bytes"))
    single = each.select("row", "repository", "owner", "kind", "find", end.alias("end"), byte_end.alias("byte_end")).where("find.hash is not null")

    held = single.select("find.hash", "repository", "owner").distinct()
    counts = held.groupBy("hash").agg(F.count_distinct(F.struct("repository")).alias("repositories"), F.count_distinct("owner").alias("owners"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    known = F.col("kind") < len(FORMATS)
    placed = single.select(
        "row", "kind", "end", "byte_end", (F.col("end") - F.col("find.size")).alias("start"), (F.col("byte_end") - F.col("find.size_bytes")).alias("byte_start"), "find.hash"
    ).join(counts, "hash").withColumn("live", live).where(known | F.col("live"))

    # Whether a known format overlaps shows in the farthest end among earlier spans and the nearest start among later ones.
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    apart = (F.coalesce("known_end", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("known_start") >= F.col("end"), F.lit(True))
    marked = placed.withColumn("known_start", F.min(F.when(known, F.col("start"))).over(later)).withColumn("known_end", F.max(F.when(known, F.col("end"))).over(earlier))
    reported = marked.where(known | apart).withColumn("masked", F.coalesce(F.max(F.when(F.col("live"), F.col("byte_end"))).over(earlier), F.lit(0)))
    fields = ["start", "kind", "end", "byte_start", "byte_end", "masked", "repositories", "owners", "live"]
    spans = reported.groupBy(F.col("row").alias("of")).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("spans"))
    joined = scanned.select("row", "repository").join(spans, F.col("row") == F.col("of"), "left")
    return joined.select(F.col("repository").alias(repository), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def without_secrets(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span that looks live, or run of overlapping ones, replaced by the mark.

    Pieces are cut from the text's bytes, where a place is found without counting characters from the start.
    """
    live = F.filter(spans, lambda s: s["live"])

    def masked(content: Column) -> Column:
        heads = F.filter(live, lambda s: s["byte_start"] >= s["masked"])
        pieces = F.transform(heads, lambda s: F.decode(F.substring(content, s["masked"] + 1, s["byte_start"] - s["masked"]), "UTF-8"))
        rest = F.array_max(F.transform(live, lambda s: s["byte_end"]))
        return F.concat(F.array_join(pieces, mark), F.lit(mark), F.decode(F.substring(content, rest + 1, F.octet_length(content)), "UTF-8"))

    return F.when(F.size(live) > 0, F.transform(F.array(text.cast("binary")), masked)[0]).otherwise(text)
